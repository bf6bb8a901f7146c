"""Test that invalid configurations and models fail fast with clear errors."""

from types import SimpleNamespace

import numpy as np
import pytest
from trailcast.sources import weights
from trailcast.workspace import get_shared_folder


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_load_rejects_oversized_and_incomplete_models(spark, small_dir, monkeypatch):
    with pytest.raises(ValueError, match="no tensors"):
        weights.load_saved_model(spark, small_dir, "transformer")
    monkeypatch.setattr(weights, "MAX_MODEL_BYTES", 1_000)
    with pytest.raises(ValueError, match="too large"):
        weights.load_saved_model(spark, small_dir, "rec")
