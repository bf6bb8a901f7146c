"""Incremental batch updates to the user sequence and vector stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.times import utc_month
from trailcast.operators.cleaning import filter_complete_checkins
from trailcast.sources.keyed_table import INITIAL_LOAD_LABEL, KeyedTable
from trailcast.sources.sequence_store import SequenceStore
from trailcast.sources.tables import read_table
from trailcast.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    repartition_if_small,
)

__all__ = ["merge_checkins_into_sequences", "upsert_user_vectors"]

_VECTOR_SCHEMA = "user_id bigint, vec array<float>, view_id bigint, change_kind string"


def merge_checkins_into_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_delivery: str = "2022-07",
) -> DataFrame:
    """Merge monthly batches of check-ins into stored user sequences using a fixed grid.

    Months before ``first_delivery`` form the initial load. A rerun with the same ``output_dir`` adds only
    missing data: new months and late-arriving rows for months already loaded.
    """
    checkins = filter_complete_checkins(read_table(spark, data_dir, "checkins"))
    period = F.col("period")
    period_expr = F.when(
        F.col("checkin_time") < first_delivery, INITIAL_LOAD_LABEL
    ).otherwise(utc_month("checkin_time"))
    with scratch_scope(spark):
        with_period = checkins.withColumn("period", period_expr).drop(
            "checkin_time", "location_id"
        )
        batches = materialize(with_period.sortWithinPartitions("period"))
        folder = resolve_output_folder(spark, output_dir, "sequence-store")
        store = SequenceStore.open(folder, batches.filter(period == INITIAL_LOAD_LABEL))
        for batch_label, row_count in sorted(
            batches.groupBy("period").count().collect()
        ):
            store.merge(batches.filter(period == batch_label), batch_label, row_count)
    return store.read()


def vector_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``upsert_user_vectors`` maintains in its output folder."""
    return KeyedTable(spark, f"{folder}/vectors", _VECTOR_SCHEMA, ("user_id",))


def upsert_user_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's first view vector from the last training epoch into the vector store.

    ``change_kind`` records how a row last changed. Reapplying an epoch to the same store is a no-op.
    """
    store = vector_store(
        spark, resolve_output_folder(spark, output_dir, "vector-store")
    )
    vectors = read_table(spark, data_dir, "user_vectors")
    initial_rows = vectors.selectExpr(
        "user_id",
        "train_vec AS vec",
        "bigint(NULL) AS view_id",
        "'kept' AS change_kind",
    )
    store.upsert(repartition_if_small(initial_rows, "user_id"), INITIAL_LOAD_LABEL)

    views = read_table(spark, data_dir, "view_vectors")
    (last_epoch,) = views.agg(F.max("epoch_no")).first()
    if last_epoch is not None:
        first_view = F.min_by(
            F.struct("vec", "view_id"), F.struct("batch_id", "view_id")
        ).alias("view")
        updates = (
            views.filter(F.col("epoch_no") == last_epoch)
            .groupBy("user_id")
            .agg(first_view)
        )
        joined = updates.join(
            store.read().select("user_id", "change_kind"), "user_id", "left"
        )
        change_kind = F.when(F.col("change_kind").isNull(), "inserted").otherwise(
            "updated"
        )
        store.upsert(
            joined.select("user_id", "view.*", change_kind.alias("change_kind")),
            f"epoch-{last_epoch}",
        )
    return store.read()
