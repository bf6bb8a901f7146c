"""Tests for stored tables: failure recovery, idempotent writes and out-of-order batches."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_duckdb_query, write_tables
from trailcast.functions.times import utc_month
from trailcast.operators.cleaning import filter_complete_checkins
from trailcast.plans import stores, stores_sql
from trailcast.sources import files
from trailcast.sources.keyed_table import KeyedTable
from trailcast.sources.sequence_store import SequenceStore
from trailcast.sources.tables import read_table


@pytest.fixture
def stop_before_marker(monkeypatch):
    """Make the write for a given label fail once, after its data is written but before its commit marker."""
    write_text = files.write_text

    def inject_failure(label: str) -> None:
        def write_or_fail(spark, path: str, text: str = "") -> None:
            if path.partition("@")[0].endswith(label):
                monkeypatch.undo()
                raise RuntimeError("stopped")
            write_text(spark, path, text)

        monkeypatch.setattr(files, "write_text", write_or_fail)

    return inject_failure


def test_keyed_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ("id",), max_changes=2
    )
    expected = {}
    assert table.read().collect() == []
    for batch_id in range(5):
        for value in (batch_id, -1):
            table.upsert(
                spark.range(batch_id, batch_id + 3).withColumn("value", F.lit(value)),
                f"load-{batch_id}",
            )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not any("version=2" in path for path in table.read().inputFiles())


def test_merge_resumes_and_accepts_out_of_order_months(
    spark, awkward_dir, tmp_path, stop_before_marker
):
    stop_before_marker("2022-07")
    with pytest.raises(RuntimeError, match="stopped"):
        stores.merge_checkins_into_sequences(spark, awkward_dir, str(tmp_path))
    august = filter_complete_checkins(
        read_table(spark, awkward_dir, "checkins")
    ).filter(utc_month("checkin_time") == "2022-08")
    for _ in range(2):
        SequenceStore.open(str(tmp_path), august).merge(august, "2022-08")
    merged = stores.merge_checkins_into_sequences(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        merged, run_duckdb_query(awkward_dir, stores_sql.MERGE_CHECKINS_INTO_SEQUENCES)
    )


def test_late_arriving_rows_are_merged_exactly_once(spark, tmp_path):
    rows = [
        (1, "2022-06-01T00:00:00Z", 1.0, 1.0, "a"),
        (1, "2022-07-01T00:00:00Z", 1.0, 1.0, "a"),
    ]
    stores.merge_checkins_into_sequences(
        spark, write_tables(tmp_path / "early", checkins=rows), str(tmp_path)
    )
    late_dir = write_tables(
        tmp_path / "late",
        checkins=[*rows, *rows, (2, "2022-07-02T00:00:00Z", 2.0, 0.0, "b")],
    )
    for _ in range(2):
        merged = stores.merge_checkins_into_sequences(spark, late_dir, str(tmp_path))
        assert_same_rows(
            merged, run_duckdb_query(late_dir, stores_sql.MERGE_CHECKINS_INTO_SEQUENCES)
        )


def test_merge_does_not_read_or_rewrite_existing_data(spark, small_dir, tmp_path):
    checkins = filter_complete_checkins(read_table(spark, small_dir, "checkins"))
    store = SequenceStore.open(str(tmp_path), checkins)
    for part_file in (tmp_path / "sequences").rglob("part-*"):
        part_file.write_text("Made unreadable for the test.")
    store.merge(checkins.limit(2), "2022-07")
    assert store.table.deliveries("2022-07").count() == 2


def test_store_initialized_from_empty_input_has_one_cell(spark, small_dir, tmp_path):
    checkins = filter_complete_checkins(read_table(spark, small_dir, "checkins"))
    store = SequenceStore.open(str(tmp_path), checkins.limit(0))
    store.merge(checkins, "everything")
    assert store.read().select(F.explode("cell_keys")).groupBy(
        "col"
    ).count().collect() == [("(0, 0)", checkins.count())]


def test_failed_vector_upsert_leaves_store_unchanged(
    spark, awkward_dir, tmp_path, stop_before_marker
):
    stop_before_marker("epoch-1")
    with pytest.raises(RuntimeError, match="stopped"):
        stores.upsert_user_vectors(spark, awkward_dir, str(tmp_path))
    assert stores.vector_store(spark, str(tmp_path)).read().select(
        "change_kind"
    ).distinct().collect() == [("kept",)]
    for _ in range(2):
        result = stores.upsert_user_vectors(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            result, run_duckdb_query(awkward_dir, stores_sql.UPSERT_USER_VECTORS)
        )
