"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, lower, lpad, sha2

from forecourt.llm import bpe, language, packing, quality, simhash, top_k, toxicity
from forecourt.llm.samples import in_fold
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    extract_page_links,
)
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3

# The fold held out from each model's training data, as (number of folds, fold index).
QUALITY_HOLDOUT_FOLD = (5, 0)
LANGUAGE_HOLDOUT_FOLD = (4, 2)
TOXICITY_HOLDOUT_FOLD = (4, 2)

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2

# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 1024

# Vectors are quantized in steps of 1/256; every 50th is a query for its top 5 neighbours.
VECTOR_SCALE = 256
QUERY_STRIDE = 50
TOP_K = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train the language identification model on the corpus, excluding the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    return language.train(docs.filter(~in_fold(*LANGUAGE_HOLDOUT_FOLD)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and the aliases found in page links."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = apply_url_rules(
        pages.select("page_id", "url"), URL_RULES, extract_page_links(pages)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return _select_predictions(
        quality.score(docs, quality.train(docs, labels)), QUALITY_HOLDOUT_FOLD
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    write_token_files(read_table(spark, data_dir, "documents"), folder, FILE_END_ID)
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language and flag low-confidence predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify(docs, language_model(spark, data_dir))
    return predictions.select(
        "doc_id", _is_held_out(LANGUAGE_HOLDOUT_FOLD), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.explode_pieces(
        packing.pack_documents(docs, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        toxicity.score(docs, toxicity_model(spark, data_dir)), TOXICITY_HOLDOUT_FOLD
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    return bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-k inner product search over all embeddings, using every 50th as a query."""
    vector = top_k.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k.find_top_inner_products(queries, vectors, TOP_K)


def _is_held_out(fold: tuple[int, int]) -> Column:
    return coalesce(in_fold(*fold), lit(False)).alias("held_out")


def _select_predictions(scored: DataFrame, fold: tuple[int, int]) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(fold), "score", predicted)
