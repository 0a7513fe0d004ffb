"""Tests that the code paths for hot keys and long chains return the same rows as the baseline implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    PREVIOUS_NOON,
    NOON,
    write_input_tables,
    create_df,
    append_to_table,
    month,
    staged,
)
from tests.support import assert_tables_equal, run_reference_sql, to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT, WAGES
from workgauge.operators import deliveries
from workgauge.operators.chains import resolve_chain_ends, traverse_chains
from workgauge.operators.hierarchy import build_area_closure
from workgauge.operators.revisions import revision_history
from workgauge.operators.skew import find_hot_keys, salted_join, with_adjacent_rows
from workgauge.plans.catalog import Catalog
from workgauge.sources import sizes
from workgauge.sources.tables import read_table


def follow_links(links: dict, node) -> list:
    path = []
    while node in links and node not in path:
        path.append(node)
        node = links[node]
    return path


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    keys = [1] * 60 + [None] * 20 + [2, 3, 3] + [9] * 15
    skewed_df = create_df(spark, "id bigint, key bigint", list(enumerate(keys)))
    lookup_df = create_df(
        spark,
        "key bigint, value string",
        [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (None, "e")],
    )
    hot_keys_df = find_hot_keys(skewed_df, ["key"], rows_per_slice=10)
    assert to_sorted_rows(hot_keys_df) == [(None, 2), (1, 6), (9, 2)]
    assert_tables_equal(
        salted_join(
            skewed_df, lookup_df, ["key"], how, hot=hot_keys_df, spread_by="id"
        ),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000).withColumn("key", F.lit(0).cast("long"))
    lookup_df = session.range(5).toDF("key")
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        ["key"],
        "inner",
        hot=find_hot_keys(skewed_df, ["key"], 100),
        spread_by="id",
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_only_oversized_deliveries_are_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "BUSY_ROWS", 10)
    rows = [
        staged(UNEMPLOYMENT, "2024-01-01", 1.0, 4.0, market=market)
        for market in [1] * 50 + [2] * 2
    ]
    deduplicated_df = deliveries.deduplicate_oversized_deliveries(
        create_df(spark, UNEMPLOYMENT.table, rows)
    )
    assert to_sorted_rows(deduplicated_df) == [tuple(row.values()) for row in rows[-3:]]


@pytest.mark.parametrize("most_broadcast", [10**6, 0])
@pytest.mark.parametrize(
    ("copied_delivery", "shuffles"), [(PREVIOUS_NOON, 1), (NOON, 2)]
)
def test_only_oversized_latest_delivery_is_deduplicated_before_market_shuffle(
    spark, tmp_path, monkeypatch, capsys, most_broadcast, copied_delivery, shuffles
):
    monkeypatch.setattr(sizes, "MOST_BROADCAST_KEYS", most_broadcast)
    monkeypatch.setattr(deliveries, "BUSY_ROWS", 10)
    wage_rows = [
        staged(WAGES, "2025-12-01", 126.7, 4.6, at=retrieved_at)
        for retrieved_at in [NOON, *[copied_delivery] * 50]
    ]
    input_dir = write_input_tables(
        tmp_path, *wage_rows, staged(CPI, "2025-12-01", 100.7, 2.9)
    )
    annual_df = Catalog.of_deliveries(spark, input_dir).pinned()[
        "agg_wages_prices_annual"
    ]
    annual_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert to_sorted_rows(annual_df) == [(1, 2025, 1, 4.6, 2.9, 1.65, 1, False)]


def test_adjacent_rows_are_found_within_and_across_hours(spark):
    rng = random.Random(4)
    minutes_by_key = {1: sorted(rng.sample(range(600), 40)), 2: [0], 3: [0, 1, 500]}
    rows = [
        (key, NOON + timedelta(minutes=minute), minute)
        for key, minutes in minutes_by_key.items()
        for minute in minutes
    ]
    adjacent_df = with_adjacent_rows(
        create_df(spark, "key bigint, retrieved_at_utc timestamp, minute bigint", rows),
        ["key"],
        ["minute"],
    )
    actual = to_sorted_rows(
        adjacent_df.select(
            "key",
            "minute",
            F.col("previous.minute").alias("a"),
            F.col("next.minute").alias("b"),
        )
    )
    assert actual == [
        (key, *values)
        for key, minutes in minutes_by_key.items()
        for values in zip(minutes, [None, *minutes], [*minutes[1:], None])
    ]


@pytest.mark.parametrize("busy_rows", [1, 500])
def test_skewed_market_revision_history_matches_reference_sql(
    spark, tmp_path, busy_rows
):
    rng, rows = random.Random(5), []
    for market, delivery_count in ((1, 400), (2, 12)):
        for minute in rng.sample(range(3000), delivery_count):
            retrieved_at = NOON + timedelta(minutes=minute)
            for month_num, rates in enumerate(
                [[4.0], [4.0, 4.1, None], [4.0] * 15 + [4.1]], start=1
            ):
                row = staged(
                    UNEMPLOYMENT,
                    month(2024, month_num),
                    None,
                    rng.choice(rates),
                    market=market,
                    at=retrieved_at,
                )
                rows += [row] * rng.choice([0, 1, 1, 2])
    append_to_table(tmp_path, UNEMPLOYMENT.table, rows)
    history_df = revision_history(
        read_table(spark, str(tmp_path), UNEMPLOYMENT.table), UNEMPLOYMENT, busy_rows
    )
    assert_tables_equal(history_df, run_reference_sql(tmp_path, "revision_history"))


def test_chain_ends_match_sequential_traversal(spark):
    rng = random.Random(6)
    links = {node: node + 1 for node in range(300)} | {300: None}
    links |= {
        node: rng.choice([None, 0, 0, node, 9999, *rng.sample(range(301, 500), 9)])
        for node in range(301, 500)
    }
    links |= {node: 500 + (node + 1) % 4 for node in range(500, 504)}
    expected = []
    for node in links:
        *preceding_nodes, last_node = follow_links(links, node)
        ended_row = (node, "ended", last_node, len(preceding_nodes))
        expected.append(
            ended_row
            if links[last_node] is None
            else (
                node,
                "circular" if links[last_node] in links else "dangling",
                None,
                None,
            )
        )
    nodes_df = create_df(spark, "node bigint, next_node bigint", list(links.items()))
    assert to_sorted_rows(resolve_chain_ends(nodes_df, rows_per_slice=20)) == expected


@pytest.mark.parametrize("small_group", [1000, 8])
def test_chain_paths_match_sequential_traversal(spark, small_group):
    rng = random.Random(7)
    links_by_group = {
        size: {node: rng.choice([None, 99, *range(size)]) for node in range(size)}
        for size in range(1, 15)
    }
    links_by_group[100] = {node: node + 1 for node in range(16)}
    links_by_group[101] = {node: (node + 1) % 11 for node in range(11)}
    rows = [
        (group, node, next_node, node % 3 == 0)
        for group, links in links_by_group.items()
        for node, next_node in links.items()
    ]
    paths_df = traverse_chains(
        create_df(
            spark, "g bigint, node bigint, next_node bigint, is_start boolean", rows
        ),
        "g",
        small_group,
    )
    assert to_sorted_rows(paths_df, "g", "origin", "position", "node") == [
        (group, origin, position, node)
        for group, origin, _, is_start in rows
        if is_start
        for position, node in enumerate(follow_links(links_by_group[group], origin))
    ]


def test_large_and_small_hierarchy_strategies_return_same_closure(spark, samples):
    areas_df = read_table(spark, str(samples / "sf0.001"), "areas")
    assert_tables_equal(
        build_area_closure(areas_df, small_hierarchy=10), build_area_closure(areas_df)
    )
