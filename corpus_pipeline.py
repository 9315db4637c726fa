"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents, filter out documents with no confidently identified language,
remove near-duplicates and pack the remaining rows. Each stage takes (spark, docs, sf_dir), where
``sf_dir`` is the corpus directory whose ``documents`` and ``labels`` train the two classifiers.

Every stage processes the full text and accepts empty input and nulls in any column. The three
filters return retained rows unchanged and preserve all input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from forecourt.llm import language, packing, queries, simhash, toxicity
from forecourt.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows scoring below the toxicity threshold, including null and empty texts."""
    scored = toxicity.score(
        _nest_input_columns(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("score") < queries.DECISION_THRESHOLD).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by language identification, including texts with no letters."""
    identified = language.identify(
        _nest_input_columns(docs), queries.language_model(spark, sf_dir)
    )
    return identified.filter(~col("rejected")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each sequence's pieces with their token ids."""
    sequences = packing.pack_documents(
        docs, queries.SEQUENCE_END_ID, queries.SEQUENCE_TOKENS
    )
    return packing.explode_pieces(sequences).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Empty input passes through all stages and produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with classifier output."""
    return docs.select("text", struct("*").alias("row"))
