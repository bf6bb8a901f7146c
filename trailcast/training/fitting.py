"""Data-parallel training with local optimiser steps and weight averaging (McMahan et al., 2017).

Examples are partitioned once into shards of bounded size, and each epoch is split into rounds. In a round, each
shard takes a few optimiser steps from the current weights, then a tree aggregation averages the weights and the
optimiser state. Multiple runs over the same examples share each round's Spark job. Shard and round assignment
depends only on the examples, so the result is unaffected by cluster size or executor loss.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from trailcast.functions import ColumnOrName
from trailcast.functions.draws import DeterministicRandom
from trailcast.functions.numbers import int_div
from trailcast.models.layers import Weights
from trailcast.sources import files
from trailcast.sources.logs import format_epoch_line
from trailcast.sources.weights import check_model_size, load_model, save_model

log = logging.getLogger(__name__)

# Mini-batch metrics as (sum, count) pairs, keyed by name. Must include "loss".
Metrics = dict[str, tuple[float, float]]
# Takes weights, a mini-batch, an RNG and a dict in which it accumulates the gradients of the mean loss.
Objective = Callable[[Weights, pa.RecordBatch, np.random.Generator, dict], Metrics]

_MOMENT_DECAYS = (0.5, 0.999)
_SECOND_MOMENT_FLOOR = 1e-8
# The shard count is rounded up to a multiple of this, provided each shard still gets two mini-batches.
_SHARD_MULTIPLE = 8
# Maximum number of copies of a tensor averaged at one node of the tree aggregation.
_FAN_IN = 16

_PARTIAL_SCHEMA = (
    "run string, kind string, name string, shard bigint, share double, content binary"
)
_PARTIAL_KEYS = ["run", "kind", "name"]


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters and stopping criteria.

    Training stops after ``epochs``, or early once the relative improvement in the best training loss, averaged
    over the last ``patience`` epochs, is below ``min_gain``. Neither criterion depends on the number of examples.

    The learning rate is constant; ``rate_factors`` scales it for tensors whose name contains one of its keys. A shard
    holds at most about ``shard_batches`` mini-batches, and processes about ``round_batches`` of them per round.
    """

    epochs: int
    batch_size: int
    learning_rate: float
    rate_factors: Mapping[str, float] = field(default_factory=dict)
    weight_decay: float = 0.0
    min_gain: float = 0.05
    patience: int = 1
    round_batches: int = 32
    shard_batches: int = 1_024

    def using(
        self, epochs: int | None = None, learning_rate: float | None = None
    ) -> "Schedule":
        """Return a copy of this schedule with the non-None overrides applied."""
        overrides = {"epochs": epochs, "learning_rate": learning_rate}
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def is_done(self, history: list[dict[str, float]]) -> bool:
        losses = [metrics.get("loss", 0.0) for metrics in history]
        prior_losses = losses[: -self.patience]
        has_plateaued = bool(prior_losses) and min(losses) >= (
            1 - self.min_gain * self.patience
        ) * min(prior_losses)
        return has_plateaued or len(losses) >= self.epochs

    def rate(self, name: str) -> float:
        return self.learning_rate * next(
            (factor for key, factor in self.rate_factors.items() if key in name), 1.0
        )

    def shard_count(self, row_count: int) -> int:
        batches = math.ceil(row_count / self.batch_size)
        return max(
            min(
                _SHARD_MULTIPLE
                * math.ceil(batches / self.shard_batches / _SHARD_MULTIPLE),
                batches // 2,
            ),
            1,
        )

    def round_count(self, row_count: int) -> int:
        return max(
            math.ceil(
                row_count
                / self.shard_count(row_count)
                / self.batch_size
                / self.round_batches
            ),
            1,
        )

    def places(self, row_count: int, key: ColumnOrName) -> dict[str, Column]:
        """Return pseudorandom ``_shard`` and ``_round`` columns, derived deterministically from ``key``."""
        counts = {
            "_shard": self.shard_count(row_count),
            "_round": self.round_count(row_count),
        }
        return {
            name: DeterministicRandom(name, 0).below(count, key).cast("int")
            for name, count in counts.items()
        }


@dataclass(frozen=True)
class Run:
    """Training state of one model, including the mean of each metric for every completed epoch.

    ``energy`` holds each tensor's second-moment state: the decayed sum of mean squared gradients and the decayed count.
    If an example spans multiple rows, ``unpack`` converts a shard's rows to examples with ``num_rows`` and ``take``.
    """

    weights: Weights
    objective: Objective
    seed: int = 0
    history: list[dict[str, float]] = field(default_factory=list)
    energy: dict[str, list[float]] = field(default_factory=dict)
    unpack: Callable | None = None


def sum_and_count(values: np.ndarray) -> tuple[float, float]:
    return float(values.sum()), len(values)


def _run_local_steps(
    run: Run, rows: pa.RecordBatch, rng: np.random.Generator, schedule: Schedule
) -> Iterator[tuple]:
    """Train for one pass over ``rows``, yielding (kind, name, sample weight, values) for updated state and metrics.

    Uses Adam with a single second moment per tensor. Updates within a tensor stay proportional to the
    gradient, so one shard's update for a rare cell survives averaging with shards that never saw that cell.
    The first moment has an effective window of about two steps, so it is reset every round.
    """
    weights = dict(run.weights)
    second_moments = dict(run.energy)
    metrics = defaultdict(lambda: np.zeros(2))
    (beta1, beta2), momentum = _MOMENT_DECAYS, defaultdict(float)
    rows = run.unpack(rows) if run.unpack else rows
    batches = np.array_split(
        rng.permutation(rows.num_rows), math.ceil(rows.num_rows / schedule.batch_size)
    )
    for step, batch_indices in enumerate(batches, start=1):
        grads = defaultdict(float)
        for name, metric in run.objective(
            weights, rows.take(batch_indices), rng, grads
        ).items():
            metrics[name] += metric
        for name, gradient in grads.items():
            lr, (sum_sq, count) = schedule.rate(name), second_moments.get(
                name, (0.0, 0.0)
            )
            sum_sq, count = (
                beta2 * sum_sq + float(np.vdot(gradient, gradient)) / gradient.size,
                beta2 * count + 1,
            )
            second_moments[name] = [sum_sq, count]
            step_size = (
                lr
                / (1 - beta1**step)
                / (math.sqrt(sum_sq / count) + _SECOND_MOMENT_FLOOR)
            )
            decayed = (
                weights[name] * (1 - lr * schedule.weight_decay)
                if schedule.weight_decay
                else weights[name]
            )
            # The output head for a fine grid takes megabytes, so reuse the gradient buffer for the update.
            gradient -= momentum[name]
            momentum[name] += np.multiply(gradient, 1 - beta1, out=gradient)
            weights[name] = np.subtract(
                decayed,
                np.multiply(momentum[name], step_size, out=gradient),
                out=gradient,
            )
    for name in momentum:
        yield from (
            ("weights", name, rows.num_rows, weights[name]),
            ("energy", name, rows.num_rows, second_moments[name]),
        )
    yield from (
        ("measure", name, count, total / count)
        for name, (total, count) in metrics.items()
        if count
    )


def _build_partial(
    run_name: str, shard: int, kind: str, name: str, sample_weight: float, values
) -> dict:
    content = np.asarray(values, np.float32).tobytes()
    return dict(
        run=run_name,
        kind=kind,
        name=name,
        shard=shard,
        share=float(sample_weight),
        content=content,
    )


def _average_partials(parts: pa.Table) -> pa.Table:
    """Return the weighted mean of each tensor or metric, summing in shard order for determinism."""
    groups = defaultdict(list)
    for part in parts.sort_by("shard").to_pylist():
        groups[part["run"], part["kind"], part["name"]].append(part)
    merged = []
    for (run_name, kind, name), group in groups.items():
        total_weight = sum(part["share"] for part in group)
        mean = sum(
            part["share"] / total_weight * np.frombuffer(part["content"], np.float32)
            for part in group
        )
        merged.append(
            _build_partial(
                run_name, group[0]["shard"] // _FAN_IN, kind, name, total_weight, mean
            )
        )
    return pa.Table.from_pylist(merged, parts.schema)


def _group_runs(run_names: list[str], shard_count: int, cores: int) -> list[list[str]]:
    """Group runs into tasks to minimise round duration, assuming that reading a shard costs as much as one run."""

    def estimate_duration(group_count: int) -> int:
        return math.ceil(shard_count * group_count / cores) * (
            math.ceil(len(run_names) / group_count) + 1
        )

    group_count = min(range(1, len(run_names) + 1), key=estimate_duration)
    return [run_names[offset::group_count] for offset in range(group_count)]


def _run_round(
    round_df: DataFrame, shard_count: int, runs: Mapping[str, Run], schedule: Schedule
) -> list[dict]:
    """Train every shard for one round and average the partial results. Only the average is collected to the driver."""
    check_model_size(
        sum(tensor.nbytes for run in runs.values() for tensor in run.weights.values())
    )
    broadcast_weights = round_df.sparkSession.sparkContext.broadcast(
        {name: run.weights for name, run in runs.items()}
    )
    runs_without_weights = {
        name: replace(run, weights={}) for name, run in runs.items()
    }

    def train_shard(
        names: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            batches.clear()
            shard = rows["_shard"][0].as_py()
            round_no = rows["_round"][0].as_py()
            for name in names:
                run = runs_without_weights[name]
                rng = np.random.default_rng(
                    [run.seed, len(run.history), round_no, shard]
                )
                results = _run_local_steps(
                    replace(run, weights=broadcast_weights.value[name]),
                    rows,
                    rng,
                    schedule,
                )
                if partials := [
                    _build_partial(name, shard, *result) for result in results
                ]:
                    yield pa.RecordBatch.from_pylist(partials)

    groups = _group_runs(
        list(runs), shard_count, round_df.sparkSession.sparkContext.defaultParallelism
    )
    df = reduce(
        DataFrame.union,
        [
            round_df.mapInArrow(partial(train_shard, names), _PARTIAL_SCHEMA)
            for names in groups
        ],
    )
    while shard_count > 1:
        df = df.groupBy(*_PARTIAL_KEYS, int_div("shard", _FAN_IN)).applyInArrow(
            _average_partials, _PARTIAL_SCHEMA
        )
        shard_count = math.ceil(shard_count / _FAN_IN)
    averaged = df.toArrow().to_pylist()
    broadcast_weights.destroy()
    return averaged


def _run_epoch(
    rounds: Iterable[DataFrame],
    shard_count: int,
    runs: Mapping[str, Run],
    schedule: Schedule,
) -> dict[str, Run]:
    runs = {
        name: replace(run, weights=dict(run.weights), energy=dict(run.energy))
        for name, run in runs.items()
    }
    metric_sums = {name: defaultdict(lambda: np.zeros(2)) for name in runs}
    for round_df in rounds:
        for result in _run_round(round_df, shard_count, runs, schedule):
            run, name, values = (
                runs[result["run"]],
                result["name"],
                np.frombuffer(result["content"], np.float32),
            )
            if not np.isfinite(values).all():
                raise FloatingPointError(
                    f"Fitting {result['run']} has diverged: {name} is not finite."
                )
            if result["kind"] == "weights":
                run.weights[name] = values.reshape(run.weights[name].shape)
            elif result["kind"] == "energy":
                run.energy[name] = values.tolist()
            else:
                metric_sums[result["run"]][name] += (
                    values.item() * result["share"],
                    result["share"],
                )
    means = {
        name: {
            key: float(total / count)
            for key, (total, count) in metric_sums[name].items()
        }
        for name in runs
    }
    return {
        name: replace(run, history=[*run.history, means[name]])
        for name, run in runs.items()
    }


def _save_checkpoint(spark: SparkSession, run: Run, folder: str) -> None:
    """Save an epoch checkpoint. It is valid only once the completion marker, which is written last, exists."""
    folder = f"{folder}/epoch-{len(run.history):05d}"
    save_model(spark, run.weights, f"{folder}/weights")
    files.write_text(
        spark,
        f"{folder}/progress.json",
        json.dumps({"history": run.history, "energy": run.energy}),
    )
    files.write_text(spark, f"{folder}/complete")


def _resume(spark: SparkSession, run: Run, folder: str) -> Run:
    marker_paths = files.glob_paths(spark, f"{folder}/epoch-*/complete")
    if not marker_paths:
        return run
    folder = marker_paths[-1].removesuffix("/complete")
    weights = {
        name: tensor.astype(np.float32)
        for name, tensor in load_model(spark, f"{folder}/weights").items()
    }
    return replace(
        run,
        weights=weights,
        **json.loads(spark.read.text(f"{folder}/progress.json").first()[0]),
    )


def fit_rounds(
    spark: SparkSession,
    get_rounds: Callable[[int], Iterable[DataFrame]],
    shard_count: int,
    runs: Mapping[str, Run],
    schedule: Schedule,
    checkpoint_dir: str | None = None,
) -> dict[str, Run]:
    """Train on the DataFrames from ``get_rounds(epoch)``: one per ``_round``, with one partition per ``_shard``."""
    runs = dict(runs)
    if checkpoint_dir:
        runs = {
            name: _resume(spark, run, f"{checkpoint_dir}/{name}")
            for name, run in runs.items()
        }
    while active_runs := {
        name: run for name, run in runs.items() if not schedule.is_done(run.history)
    }:
        epoch = min(len(run.history) for run in active_runs.values())
        epoch_runs = {
            name: run for name, run in active_runs.items() if len(run.history) == epoch
        }
        for name, run in _run_epoch(
            get_rounds(epoch), shard_count, epoch_runs, schedule
        ).items():
            runs[name] = run
            log.info("%s: %s", name, format_epoch_line(epoch, run.history[-1]))
            if checkpoint_dir:
                _save_checkpoint(spark, run, f"{checkpoint_dir}/{name}")
    return runs


def fit(
    examples: DataFrame,
    key: str,
    runs: Mapping[str, Run],
    schedule: Schedule,
    augment: Callable[[DataFrame, int], DataFrame] | None = None,
    checkpoint_dir: str | None = None,
    row_count: int | None = None,
) -> dict[str, Run]:
    """Train each run on ``examples`` and return the final runs. ``key`` must uniquely identify an example.

    ``augment`` resamples the examples for a given epoch and must not trigger a shuffle. If ``checkpoint_dir`` is
    set, every epoch is saved there and each run resumes from its latest checkpoint. ``row_count`` is the number
    of examples per epoch, if known.
    """
    row_count = examples.count() if row_count is None else row_count
    assigned_df = examples.withColumns(schedule.places(row_count, key))
    shard_count = schedule.shard_count(row_count)
    sharded_df = (
        assigned_df.repartitionById(shard_count, "_shard")
        .sortWithinPartitions("_round", key)
        .persist()
    )

    def get_rounds(epoch: int) -> Iterator[DataFrame]:
        epoch_df = augment(sharded_df, epoch) if augment else sharded_df
        return (
            epoch_df.filter(f"_round = {round_no}")
            for round_no in range(schedule.round_count(row_count))
        )

    try:
        return fit_rounds(
            examples.sparkSession,
            get_rounds,
            shard_count,
            runs,
            schedule,
            checkpoint_dir,
        )
    finally:
        sharded_df.unpersist()
