"""Tests that streaming output matches batch output despite out-of-order data and restarts."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.awkward import INVALID_BODIES
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)
from trailcast.plans import grid, serving
from trailcast.sources.keyed_table import KeyedTable
from trailcast.sources.tables import table_path
from trailcast.streaming import jobs, jobs_sql


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Feed a shuffled table to a job in three batches, injecting one failure right after the second is upserted."""
    upsert = KeyedTable.upsert

    def upsert_then_fail(*args) -> None:
        upsert(*args)
        raise RuntimeError("stopped")

    def run(job, table_name: str, *args):
        table = pq.read_table(table_path(awkward_dir, table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        row_order = random.Random(0).sample(range(len(table)), len(table))
        for batch_id in range(3):
            pq.write_table(
                table.take(row_order[batch_id::3]), input_dir / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                    job(spark, str(input_dir), *args, str(tmp_path / "table"))
            else:
                result = job(spark, str(input_dir), *args, str(tmp_path / "table"))
        return result

    return run


def test_daily_counts(deliver, awkward_dir):
    assert_same_rows(
        deliver(jobs.stream_daily_counts, "checkins"),
        run_duckdb_query(awkward_dir, jobs_sql.STREAM_DAILY_COUNTS),
    )


def test_ranking_report(deliver, awkward_dir):
    expected = run_duckdb_query(awkward_dir, jobs_sql.STREAM_RANKING_REPORT)
    assert_same_rows(deliver(jobs.stream_ranking_report, "cell_scores"), expected)


def test_user_histories(spark, deliver, awkward_dir, tmp_path):
    grid.cell_place_index(spark, awkward_dir, str(tmp_path))
    expected = run_duckdb_query(awkward_dir, jobs_sql.STREAM_USER_HISTORIES)
    assert_same_rows(
        deliver(jobs.stream_user_histories, "checkins", str(tmp_path / "grid")),
        expected,
    )


def test_streaming_responses_match_batch_job(spark, deliver, awkward_dir):
    expected = collect_rows(serving.answer_requests(spark, awkward_dir))
    assert_same_rows(
        deliver(jobs.answer_request_stream, "requests", awkward_dir), expected
    )


def test_late_request_does_not_overwrite_newer_prediction(deliver, awkward_dir):
    weights = by_hand.load_weights(awkward_dir)
    latest_by_user = {}
    for row in sorted(
        read_table_rows(awkward_dir, "requests"),
        key=lambda row: (row["sent_at"], row["request_id"]),
    ):
        if (body := row.pop("body")) not in INVALID_BODIES:
            request = json.loads(body)
            best_cell = int(
                by_hand.rec_scores(
                    weights, request["items"][: request["seq_len"]]
                ).argmax()
            )
            latest_by_user[request["user"]] = {
                "user_id": request["user"],
                **row,
                "best_cell": best_cell,
            }
    assert_same_rows(
        deliver(jobs.upsert_latest_predictions, "requests", awkward_dir),
        list(latest_by_user.values()),
    )
