"""Query plan tests for scalability: skew handling, limits before shuffles, and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from trailcast.functions.arrays import array_literal
from trailcast.operators.graph.components import find_connected_components
from trailcast.operators.graph.structure import (
    FriendGraph,
    filter_edges_by_users,
    build_undirected_edges,
)
from trailcast.operators.numbering import assign_dense_ids, number_rows, remap_ids
from trailcast.operators.sequences import collect_earliest_events
from trailcast.operators.skew import (
    collect_sorted,
    number_rows_within_key,
    with_group_aggregates,
)
from trailcast.plans import evaluation, graph_sampling, grid, profiling
from trailcast.session import CONTRACTED_EDGES
from trailcast.sources import files
from trailcast.workspace import materialize, scratch_scope, get_shared_folder

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, act_large, configure):
    """Return friendships with half the rows on user 0, and lower the AQE skew thresholds to a few kilobytes."""
    act_large()
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    return spark.range(1, NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id - 1) AS user_id", "id AS friend_id"
    )


def test_joins_on_hot_key_use_skew_join(spark, skewed):
    users = materialize(spark.range(NUM_ROWS).toDF("user_id"))
    edges = build_undirected_edges(skewed.toDF("first_friend", "second_friend"))
    assert "skew=true" in get_executed_plan(
        remap_ids(skewed, assign_dense_ids(users).rows, number="user_id")
    )
    assert "skew=true" in get_executed_plan(filter_edges_by_users(edges, users))
    assert "skew=true" in get_executed_plan(FriendGraph(users, edges).edge_degrees)


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    hot_key_df = number_rows_within_key(
        skewed, "user_id", ["friend_id"], "slot"
    ).filter("user_id = 0")
    rows = (
        hot_key_df.withColumn("task", F.spark_partition_id())
        .orderBy("friend_id")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(NUM_ROWS // 2))
    assert len({row.task for row in rows}) >= 4


def test_collect_sorted_orders_hot_key_values_and_keeps_duplicates(skewed):
    values = skewed.withColumn(
        "value", F.greatest(-F.col("friend_id"), F.lit(-NUM_ROWS // 2))
    )
    (row,) = (
        collect_sorted(values, "user_id", "value", "values")
        .filter("user_id = 0")
        .collect()
    )
    assert row["values"] == sorted(
        row.value for row in values.filter("user_id = 0").collect()
    )


def test_global_row_numbering_avoids_single_partition(skewed):
    numbered, total = number_rows(skewed, [F.desc("friend_id")], "number")
    assert (
        total == NUM_ROWS - 1
        and numbered.filter(F.col("number") != total - F.col("friend_id")).isEmpty()
    )
    assert len(
        numbered.inputFiles()
    ) == 8 and "SinglePartition" not in get_executed_plan(numbered)


def test_history_limit_is_applied_before_shuffle(skewed):
    events = skewed.selectExpr("user_id", "friend_id AS unix_time", "0 AS cell")
    assert (
        "100, Partial"
        in get_executed_plan(collect_earliest_events(events, 100)).partition(
            "Exchange"
        )[2]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    assert "ReadSchema: struct<checkin_time:string>" in get_executed_plan(
        profiling.daily_checkin_counts(spark, small_dir)
    )
    assert "LessThanOrEqual(latitude" in get_executed_plan(
        grid.lookup_cell_checkins(spark, small_dir)
    )


def test_large_array_literal_is_constant_folded(spark):
    result = spark.range(3).select(
        F.get(array_literal([7, None, 9] * 20_000, "int"), F.col("id").cast("int"))
    )
    assert result.collect() == [(7,), (None,), (9,)]
    assert "from_json" not in get_executed_plan(result.toDF("value"))


def test_group_aggregates_spread_hot_key_across_partitions(skewed):
    aggregated_df = with_group_aggregates(
        skewed, ["user_id"], rows=F.count("*"), least=F.min("friend_id")
    )
    valid_df = aggregated_df.filter(
        f"if(user_id = 0, rows = {NUM_ROWS // 2} AND least = 1, rows = 1 AND least = friend_id)"
    )
    partition_sizes = [
        row["count"]
        for row in valid_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS - 1 and max(partition_sizes) < NUM_ROWS / 5


def test_giant_component_is_spread_across_partitions(spark, skewed, configure):
    configure(
        {"spark.sql.adaptive.skewJoin.enabled": False, CONTRACTED_EDGES.key: NUM_ROWS}
    )
    graph = FriendGraph(
        spark.range(NUM_ROWS).toDF("user_id"), skewed.toDF("low_user", "high_user")
    )
    giant_component = find_connected_components(graph).filter(
        f"component_id = 0 AND component_size = {NUM_ROWS}"
    )
    partition_sizes = [
        row["count"]
        for row in giant_component.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 5


def test_neighbor_sample_files_are_smaller_than_default_parquet(
    spark, medium_dir, tmp_path
):
    samples = graph_sampling.sample_neighborhoods(spark, medium_dir, str(tmp_path))
    samples.write.parquet(str(tmp_path / "plain"))
    size, default_size = (
        sum(f.stat().st_size for f in tmp_path.glob(f"{name}/part-*"))
        for name in ("picks", "plain")
    )
    assert size < 0.9 * default_size


def test_file_with_many_splits_is_not_repartitioned(spark, medium_dir, configure):
    assert "RoundRobin" in get_executed_plan(
        evaluation.ranking_report(spark, medium_dir)
    )
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    assert "RoundRobin" not in get_executed_plan(
        evaluation.ranking_report(spark, medium_dir)
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_path,) = materialize(outer_df.coalesce(1)).inputFiles()
    assert outer_df.count() == 3 and not files.exists(spark, inner_path)


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )
