"""Logistic regression classifiers with feature preprocessing built into the saved pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.operators.frames import union_by_name

_CATEGORY_HASH_BUCKETS = 256

# Each solver iteration scans the training data. These settings converge in about 15 iterations.
REG_PARAM = 0.003
TOLERANCE = 1e-3


def log_scale_inputs(*columns: str) -> dict[str, str]:
    """Return SQL expressions for each column's log transform and null indicator.

    The log transform limits the influence of outliers from catch-all accounts.
    """
    scaled = {f"log_{name}": f"log1p(greatest(double({name}), 0))" for name in columns}
    return scaled | {f"no_{name}": f"int({name} IS NULL)" for name in columns}


def build_feature_stages(
    inputs: Mapping[str, str], categories: Sequence[str] = ()
) -> list[Transformer]:
    """Build stages that assemble ``features`` from SQL expressions and categorical columns.

    The expressions must never evaluate to null.
    """
    expressions = ", ".join(f"{sql} AS {name}" for name, sql in inputs.items())
    stages = [SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")]
    columns = list(inputs)
    if categories:
        hasher = FeatureHasher(
            numFeatures=_CATEGORY_HASH_BUCKETS, inputCols=list(categories)
        )
        stages.append(hasher.setOutputCol("categories"))
        columns.append("categories")
    return [*stages, VectorAssembler(inputCols=columns, outputCol="features")]


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    inputs: Mapping[str, str],
    categories: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts the boolean ``label_col``.

    One pseudo-observation with null features is added per class, as in Laplace smoothing, so
    fitting succeeds even if the training set is empty or has a single class.
    """
    labelled = train_df.withColumn("label", col(label_col).cast("long"))
    pseudo_observations = train_df.sparkSession.range(0, 2, numPartitions=1).toDF(
        "label"
    )
    regression = LogisticRegression(regParam=REG_PARAM, tol=TOLERANCE)
    stages = [*build_feature_stages(inputs, categories), regression]
    return Pipeline(stages=stages).fit(union_by_name([labelled, pseudo_observations]))


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
