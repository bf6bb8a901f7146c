"""One job per corpus operator, reading the ``documents``, ``labels`` and ``embeddings`` tables in a data directory.

Jobs that rewrite text or produce token ids report digests of the output so that runs can be compared.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm.bpe import BytePairCodec
from trailcast.llm.exact_dedup import exact_duplicates
from trailcast.llm.licenses import MIN_SCORE, scan_licenses
from trailcast.llm.line_dedup import MIN_DOCUMENTS, drop_frequent_lines
from trailcast.llm.minhash import JaccardSimilarity
from trailcast.llm.near_dedup import near_duplicates
from trailcast.llm.neighbours import TARGET_RECALL, nearest_neighbours
from trailcast.llm.packing import SEQUENCE_TOKENS, pack_documents
from trailcast.llm.passage_dedup import MIN_WORDS, drop_repeated_passages
from trailcast.llm.pii import pseudonymize
from trailcast.llm.toxicity import (
    MAX_EXAMPLES,
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from trailcast.llm.word_cache import ID_BYTES
from trailcast.sources.tables import table_path
from trailcast.workspace import repartition_if_small

__all__ = [
    "remove_boilerplate_lines",
    "search_embeddings",
    "rate_toxicity",
    "group_near_duplicates",
    "group_exact_duplicates",
    "pseudonymize_documents",
    "remove_repeated_passages",
    "pack_sequences",
    "round_trip_tokens",
    "find_licenses",
]

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SECRET_CONFIG_KEY = "spark.trailcast.pseudonymSecret"

_PUBLIC_SECRET = "not a secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a quarter of the ids."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~_is_held_out())
    return fit_toxicity(_read_texts(spark, data_dir), labels, max_examples=max_examples)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return ``spark.trailcast.pseudonymSecret``, falling back to a public default meant for trial runs."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone with this library can undo the pseudonyms.",
            SECRET_CONFIG_KEY,
        )
    return secret or _PUBLIC_SECRET


def remove_boilerplate_lines(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Drop lines shared by many documents, and report each document's line counts and cleaned-text digest."""
    cleaned = drop_frequent_lines(_read_texts(spark, data_dir), min_documents)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    every: int = 50,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each row whose id is divisible by ``every``."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % every == 0), vectors, count, recall
    )


def rate_toxicity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train the toxicity classifier and score every document, flagging those in the held-out set."""
    scored = score_toxicity(
        _read_texts(spark, data_dir),
        train_toxicity_model(spark, data_dir, max_examples),
        threshold,
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85, shingle_words: int = 5
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return near_duplicates(
        _read_texts(spark, data_dir), JaccardSimilarity(threshold, shingle_words)
    )


def group_exact_duplicates(
    spark: SparkSession, data_dir: str, keep_largest: bool = True
) -> DataFrame:
    """Label each document with the size of its exact-duplicate group and the id to keep."""
    return exact_duplicates(_read_texts(spark, data_dir), keep_largest=keep_largest)


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every text with pseudonyms and report the replacements."""
    return pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_secret(spark), report=True
    )


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    unit: str = "content",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove long passages that already occur earlier in the corpus and report their offsets."""
    return drop_repeated_passages(_read_texts(spark, data_dir), unit, min_words)


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = PACKING_TOKENIZER,
    end_id: int = END_ID,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences and report the position of each document segment."""
    segments = pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, end_id, sequence_tokens
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and report digests of the ids and the decoded text."""
    round_trip = BytePairCodec(spark, tokenizer_path).round_trip("text")
    tokenized = (
        repartition_if_small(_read_texts(spark, data_dir), "doc_id")
        .withColumn("trip", round_trip)
        .select("doc_id", "trip.*")
    )
    return tokenized.select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_licenses(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Report each document's license name matches (the base matches) and all labels from names and notices."""

    def join_distinct_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    scanned = scan_licenses(_read_texts(spark, data_dir), min_score=min_score)
    return scanned.withColumn(
        "names", F.filter("spans", lambda span: span["is_name"])
    ).select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        F.size("names").cast("bigint").alias("n_base"),
        F.array_min("names.start_word").cast("bigint").alias("first_word"),
        F.array_max("names.start_word").cast("bigint").alias("last_word"),
        join_distinct_labels("names.label").alias("base_labels"),
        join_distinct_labels("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )
