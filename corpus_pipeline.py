"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.llm import jobs
from trailcast.llm.exact_dedup import drop_exact_duplicates
from trailcast.llm.near_dedup import drop_near_duplicates
from trailcast.llm.packing import pack_documents
from trailcast.llm.pii import pseudonymize
from trailcast.llm.toxicity import drop_toxic
from trailcast.workspace import resolve_output_folder, scratch_scope, write_and_reload


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (five-word shingle similarity >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving the length of each text."""
    return pseudonymize(docs, jobs.get_pseudonym_secret(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, returning one row per document chunk with its token ids and their checksum."""
    return pack_documents(docs, jobs.PACKING_TOKENIZER, jobs.END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exactly),
    ("near_dedup", dedup_nearly),
    ("pii", protect_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``output_dir/<stage>``."""
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    df = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            df = write_and_reload(stage(spark, df, sf_dir), f"{output_root}/{name}")
    return df
