"""Test that job outputs round-trip without data loss and that reruns overwrite them."""

import math

import pyarrow.parquet as pq
import pytest

from tests.awkward import MAX_INT64
from trailcast import cli
from trailcast.plans import conversion
from trailcast.streaming.jobs_sql import STREAM_RANKING_REPORT


def test_friendship_conversion_preserves_rows_with_nulls(spark, tmp_path):
    (tmp_path / "dump.txt").write_text(f"1\t{MAX_INT64}\r\n\t\n3\t\n\n\t4\n3\t\n")
    converted_df = conversion.convert_friendship_dump(
        spark, str(tmp_path / "dump.txt"), str(tmp_path)
    )
    assert converted_df.collect() == [
        (1, MAX_INT64),
        (None, None),
        (3, None),
        (None, 4),
        (3, None),
    ]


def test_cli_writes_split_tables_idempotently(spark, tmp_path, caplog):
    export_csv = ',Client,LOCATION_ID_BIN,Check-in Time\n0,7,"[5, 6, 7, 8, 9]","[1, 2, 3, 4, 5]"\n1,8,[1],[1]\n'
    (tmp_path / "export.csv").write_text(export_csv)
    options = {
        "data-dir": tmp_path,
        "export-name": "export.csv",
        "user-column": "client",
        "output-dir": tmp_path,
    }
    options |= {
        "time-column": "check-in time",
        "test-targets": tmp_path / "elsewhere",
        "result": tmp_path / "result",
    }
    for _ in range(2):
        cli.main(
            [
                "split_activity_export",
                *[f"--{name}={value}" for name, value in options.items()],
            ]
        )
    expected = {
        "train_features": (0, 7, [5, 6, 7], [1, 2, 3], 8),
        "test_features": (0, 7, [6, 7, 8], [2, 3, 4], 9),
        "train_targets": (0, 7, [8], [4]),
        "elsewhere": (0, 7, [9], [5]),
    }
    for name, row in expected.items():
        assert spark.read.parquet(str(tmp_path / name)).collect() == [row]
        assert list((tmp_path / name).glob("*.snappy.parquet"))
    assert len(pq.read_table(tmp_path / "result")) == 2
    assert "Read 2 rows and wrote 1" in caplog.text
