"""Test the invariants, distributions and determinism of user and history sampling jobs."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import (
    assert_uniform_distribution,
    assert_same_rows,
    index_by_key,
    collect_rows,
    read_table_rows,
    write_tables,
)
from trailcast.functions.draws import DeterministicRandom
from trailcast.operators import sampling as operators
from trailcast.plans import graph_sampling, sampling


def test_sampling_without_replacement_is_uniform(spark):
    df = spark.range(20_000).withColumn("bound", F.lit(6))
    sampled_df = operators.sample_distinct_integers(
        df, ["id"], "bound", 3, DeterministicRandom("test", 0), "draw"
    )
    samples = (
        sampled_df.groupBy("id").agg(F.sort_array(F.collect_list("draw"))).collect()
    )
    assert_uniform_distribution(
        Counter(tuple(values) for _, values in samples), combinations(range(6), 3)
    )


@pytest.mark.parametrize(
    ("share", "expected"), [(0.0, 0), (0.29, 29_000), (1.0, 100_000)]
)
def test_exact_sample_filter_converges_over_multiple_histogram_passes(
    spark, monkeypatch, share, expected
):
    monkeypatch.setattr(operators, "_MAX_CANDIDATES", 3)
    df = spark.range(100_000)
    assert (
        df.filter(
            operators.build_exact_sample_filter(
                df, ["id"], share, DeterministicRandom("test", 0)
            )
        ).count()
        == expected
    )


def test_user_splits_have_exact_sizes(spark, data_dir):
    rows = index_by_key(sampling.split_users(spark, data_dir), "user_id")
    assert rows.keys() == by_hand.load_histories(data_dir).keys()
    train_size = len(rows) * 4 // 5
    assert Counter(row["split_name"] for row in rows.values()) == {
        "train": train_size,
        "test": len(rows) - train_size,
    }
    assert sum(row["in_validation"] for row in rows.values()) == len(rows) // 20


def test_each_epoch_is_an_independent_permutation(spark, data_dir):
    users = sorted(by_hand.load_histories(data_dir))
    rows = index_by_key(
        sampling.shuffle_into_batches(spark, data_dir), "epoch_no", "user_id"
    )
    assert (
        len(rows) == 20 * len(users)
        and max(row["slot_no"] for row in rows.values()) == 63
    )
    positions = {
        key: 64 * row["batch_no"] + row["slot_no"] for key, row in rows.items()
    }
    permutations = [[positions[epoch, user] for user in users] for epoch in range(20)]
    assert all(
        sorted(permutation) == list(range(len(users))) for permutation in permutations
    )
    assert np.abs(
        np.corrcoef([range(len(users)), *permutations]) - np.eye(21)
    ).max() < 5 / math.sqrt(len(users))


def test_random_deletion_preserves_order_and_labels(spark, data_dir):
    histories = {
        user: cells[:30] for user, cells in by_hand.load_histories(data_dir, 4).items()
    }
    rows = index_by_key(
        sampling.delete_random_events(spark, data_dir), "user_id", "drop_count"
    )
    assert rows.keys() == {
        (user, drop_count) for user in histories for drop_count in (0, 5, 10, 15)
    }
    drops_by_position = Counter()
    for (user, drop_count), row in rows.items():
        cells, kept_positions = histories[user], row["kept_positions"]
        length = len(cells) - 2
        assert (
            row["seq_len"]
            == len(kept_positions)
            == (length - drop_count if length > drop_count else length)
        )
        assert kept_positions == sorted(set(kept_positions) & set(range(1, length + 1)))
        assert (row["train_cells"], row["test_cells"]) == (
            [cells[n - 1] for n in kept_positions],
            [cells[n] for n in kept_positions],
        )
        assert [row["train_label"], row["test_label"]] == cells[-2:]
        drops_by_position.update(
            set(range(1, 29)) - set(kept_positions) if length == 28 else []
        )
    assert_uniform_distribution(drops_by_position, range(1, 29))


def load_augmentable_sequences(data_dir: str) -> dict:
    return index_by_key(
        [
            row
            for row in read_table_rows(data_dir, "user_sequences")
            if len(row["cells"]) >= 3
        ],
        "user_id",
    )


def test_dropout_removes_one_percent_of_events(spark, data_dir):
    originals = load_augmentable_sequences(data_dir)
    rows = index_by_key(sampling.event_dropout(spark, data_dir), "user_id")
    assert rows.keys() == originals.keys()
    for user, row in rows.items():
        assert row["kept_positions"] == sorted(set(row["kept_positions"]))
        for name in ("cells", "times"):
            assert row[name] == [
                originals[user][name][n - 1] for n in row["kept_positions"]
            ]
    event_count = sum(row["event_count"] for row in rows.values())
    drop_count = event_count - sum(len(row["cells"]) for row in rows.values())
    assert 0 < drop_count and abs(drop_count - event_count / 100) <= 5 * math.sqrt(
        0.0099 * event_count
    )


def test_views_are_slices_of_the_history(spark, data_dir):
    originals = load_augmentable_sequences(data_dir)
    rows = index_by_key(
        sampling.sample_sequence_views(spark, data_dir), "user_id", "view_no"
    )
    assert rows.keys() == {
        (user, view_no) for user in originals for view_no in (1, 2, 3)
    }
    for (user, _), row in rows.items():
        start, length = row["start_position"] - 1, len(row["cells"])
        assert start >= 0 and min(5, row["event_count"]) <= length <= 500
        assert all(
            row[name] == originals[user][name][start : start + length]
            for name in ("cells", "times")
        )


def test_windows_label_each_input_with_the_next_event(spark, data_dir):
    originals = load_augmentable_sequences(data_dir)
    rows = index_by_key(sampling.next_event_windows(spark, data_dir), "user_id")
    assert rows.keys() == originals.keys()
    for user, row in rows.items():
        num_steps = len(row["input_cells"])
        window = originals[user]["cells"][row["start_position"] - 1 :][: num_steps + 1]
        assert min(5, row["event_count"]) <= len(window) <= 100
        assert (row["input_cells"], row["next_cells"]) == (window[:-1], window[1:])
        assert row["scored"] == [step >= 30 for step in range(num_steps)]


def test_view_lengths_and_starts_are_uniform(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, user_sequences=[(user, [0] * 8, [0] * 8) for user in range(3_000)]
    )
    views = collect_rows(sampling.sample_sequence_views(spark, input_dir))
    assert_uniform_distribution(
        Counter(len(view["cells"]) for view in views), range(5, 9)
    )
    assert_uniform_distribution(
        Counter(view["start_position"] for view in views if len(view["cells"]) == 5),
        range(1, 5),
    )


@pytest.mark.parametrize(
    "job",
    [
        sampling.split_users,
        sampling.shuffle_into_batches,
        graph_sampling.shuffle_node_features,
        graph_sampling.negative_link_pairs,
        graph_sampling.node_dropout,
        graph_sampling.sample_neighborhoods,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir, tmp_path, act_large, job
):
    table_names = "user_sequences", "friendships", "user_vectors"
    reversed_tables = {
        name: [tuple(row.values()) for row in read_table_rows(awkward_dir, name)][::-1]
        for name in table_names
    }
    expected = collect_rows(job(spark, awkward_dir))
    act_large()
    assert_same_rows(job(spark, write_tables(tmp_path, **reversed_tables)), expected)
