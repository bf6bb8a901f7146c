"""Schemas and readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Stored sequences, scores and saved models use cell IDs from a 15 by 15 grid.
CELL_COUNT = 225
# Maximum number of files per micro-batch when a stream processes a backlog.
_FILES_PER_BATCH = 10_000

SCHEMAS = {
    "checkins": "user_id bigint, checkin_time string, latitude double, longitude double, location_id string",
    "friendships": "first_friend bigint, second_friend bigint",
    "activity_rows": "row_index bigint, user_id bigint, location_id_bin string, checkin_time string",
    "activity_lines": "line_no bigint, line_text string",
    "user_sequences": "user_id bigint, cells array<int>, times array<bigint>",
    "requests": "request_id bigint, sent_at timestamp, body string",
    "sector_places": "cell int, latitude double, longitude double",
    "user_vectors": "user_id bigint, train_vec array<float>, test_vec array<float>",
    "view_vectors": "view_id bigint, epoch_no int, batch_id bigint, user_id bigint, vec array<float>",
    "cell_scores": (
        "experiment string, try_no int, epoch_no int, batch_id bigint, user_id bigint, "
        "true_cell int, scores array<float>"
    ),
    "run_logs": "log_path string, study string, log_text string",
    "model_weights": "tensor string, shape array<int>, weights array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``inbox``, using the schema of the table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", _FILES_PER_BATCH)
        .parquet(inbox)
    )
