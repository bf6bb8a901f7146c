"""Save and load models as Parquet tables with one row per tensor: its name, shape and row-major values.

Model size depends on the architecture and cell count, never on data volume, so a model is loaded onto
the driver in full and shipped to the tasks. The size is checked before any weights are collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from trailcast.models.layers import Weights
from trailcast.sources import files
from trailcast.sources.tables import SCHEMAS, table_path

MAX_MODEL_BYTES = 256 * 2**20


def check_model_size(size_bytes: int) -> None:
    if size_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"Weights of {size_bytes} bytes are too large to send to every task."
        )


def save_model(spark: SparkSession, weights: Weights, path: str) -> None:
    table = pa.table(
        {
            "tensor": list(weights),
            "shape": pa.array(
                [tensor.shape for tensor in weights.values()], pa.list_(pa.int32())
            ),
            "weights": [
                tensor.astype(np.float32).ravel() for tensor in weights.values()
            ],
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path, mode="overwrite")


def load_model(spark: SparkSession, path: str, *parts: str) -> Weights:
    """Load the tensors named ``<part>.*`` as float64, or all tensors if no parts are given."""
    check_model_size(files.get_size_bytes(spark, path))
    tensors = spark.read.schema(SCHEMAS["model_weights"]).parquet(path)
    if parts:
        tensors = tensors.filter(F.substring_index("tensor", ".", 1).isin(*parts))
    table = tensors.toArrow()
    names = table["tensor"].to_pylist()
    if missing_parts := set(parts) - {name.partition(".")[0] for name in names}:
        raise ValueError(
            f"The model at {path} has no tensors for {sorted(missing_parts)}."
        )
    return {
        name: values.values.to_numpy().astype(np.float64).reshape(shape)
        for name, shape, values in zip(
            names, table["shape"].to_pylist(), table["weights"]
        )
    }


def save_and_reload_model(spark: SparkSession, weights: Weights, path: str) -> Weights:
    """Save a model and return the reloaded weights, so that results are reproducible from the saved files."""
    save_model(spark, weights, path)
    return load_model(spark, path)


def load_saved_model(
    spark: SparkSession, data_dir: str, *parts: str, path: str | None = None
) -> Weights:
    """Load the given model parts from ``path``, defaulting to the ``model_weights`` table in ``data_dir``."""
    return load_model(spark, path or table_path(data_dir, "model_weights"), *parts)
