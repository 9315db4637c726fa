"""Read raw tables as streams and deduplicate them, keeping the first arrival per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from forecourt.sources import files
from forecourt.sources.schemas import TABLES
from forecourt.sources.tables import find_table


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table's files in arrival order, using its declared schema.

    The jobs accept any streaming DataFrame with the same columns, such as one read from Kafka.
    """
    find_table(spark, folder, table, ["parquet"])
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(files.join(folder, f"{{{table}}}.parquet"))


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's first row by ``order_by`` once, in the batch it arrives. Requires update mode.

    Uses an aggregation, as ``dropDuplicates`` keeps an arbitrary row within a batch and sends a hot
    key to a single task. Update mode emits a key in every batch that contains it, and the key is new
    if and only if all its rows so far share one batch timestamp. Emitted rows are final, so batches
    must arrive in ``order_by`` order, which holds when those columns reflect arrival order.
    """
    value_cols = [name for name in stream.columns if name not in {*key_cols, *order_by}]
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            F.min(struct(*order_by, *value_cols)).alias("first"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*key_cols, "first.*")
    )
