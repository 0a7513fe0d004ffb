"""Validate estimates against brute-force implementations and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import create_df, month, staged
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    run_reference_sql,
    to_sorted_rows,
)
from workgauge.datasets import (
    CPI,
    MARKET_ID,
    OPEN_VACANCIES,
    TIGHTNESS,
    UNEMPLOYMENT,
    UNEMPLOYMENT_RATE,
    WAGES,
)
from workgauge.operators import fits, forecasts, paths, peers
from workgauge.operators.clusters import cluster_paths
from workgauge.operators.peers import find_nearest_peers
from workgauge.plans.catalog import Catalog
from workgauge.queries import estimates
from workgauge.sources.scratch import materialize
from workgauge.sources.tables import read_table


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, samples, tmp_path_factory):
    if request.param == "sample":
        return samples / "sf0.01"
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=2)
    return data_dir


def load_valid_values(folder, table: str, column: str) -> dict[int, dict[date, float]]:
    """Return the in-range values for each market, keyed by date."""
    lower_bound = 0 if column == UNEMPLOYMENT_RATE else math.nextafter(-100, 0)
    series = defaultdict(dict)
    for market, period, value in to_sorted_rows(
        run_reference_sql(folder, table), MARKET_ID, "period", column
    ):
        if value is not None and lower_bound <= value <= 100:
            series[market][period] = value
    return series


def load_markets(folder) -> dict[int, tuple]:
    return {
        row[0]: row[1:]
        for row in connect_duckdb(folder)
        .sql("SELECT market_id, area_id, sector_code FROM markets")
        .fetchall()
    }


def load_recent_series(folder) -> dict[int, np.ndarray]:
    months = [month(2024, month_num) for month_num in range(1, 25)]
    rates = load_valid_values(folder, "current_unemployment", UNEMPLOYMENT_RATE)
    complete_series = {
        market: np.array([history[period] for period in months])
        for market, history in rates.items()
        if set(months) <= set(history)
    }
    return {
        market: (series - series.mean()) / series.std()
        for market, series in complete_series.items()
        if np.ptp(series)
    }


def make_series_df(spark, series_by_market: dict[int, np.ndarray]):
    return create_df(
        spark,
        "market_id bigint, path array<double>",
        [(market, list(series)) for market, series in series_by_market.items()],
    )


def generate_random_walks(count: int) -> dict[int, np.ndarray]:
    walks = np.random.default_rng(11).normal(size=(count, 24)).cumsum(axis=1)
    return {
        market: (walk - walk.mean()) / walk.std() for market, walk in enumerate(walks)
    }


def assert_near_best_peers(peers_df, series_by_market: dict[int, np.ndarray]):
    rows = to_sorted_rows(peers_df)
    num_peers = min(5, len(series_by_market) - 1)
    assert [row[:2] for row in rows] == [
        (market, rank)
        for market in sorted(series_by_market)
        for rank in range(1, num_peers + 1)
    ]
    assert len(
        {(market, peer) for market, _, peer, _ in rows if market != peer}
    ) == len(rows)
    matrix = np.array(list(series_by_market.values()))
    top_corrs = {
        market: np.sort(matrix @ series / 24)[::-1][: num_peers + 1]
        for market, series in series_by_market.items()
    }
    assert all(
        abs(corr - series_by_market[market] @ series_by_market[peer] / 24) < 1e-9
        for market, _, peer, corr in rows
    )
    assert all(
        row[3] >= next_row[3]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )
    assert sum(
        corr >= top_corrs[market][rank] - 0.01 for market, rank, _, corr in rows
    ) >= 0.95 * len(rows)


def assert_consistent_clusters(
    clusters_df, series_by_market: dict[int, np.ndarray]
) -> float:
    rows = to_sorted_rows(clusters_df)
    members = defaultdict(list)
    for market, cluster, *_ in rows:
        members[cluster].append(market)
    assert [row[0] for row in rows] == sorted(series_by_market) and len(members) <= 6
    centroids = {
        cluster: np.mean([series_by_market[market] for market in markets], axis=0)
        for cluster, markets in members.items()
    }
    for market, cluster, size, distance in rows:
        assert (cluster, size) == (min(members[cluster]), len(members[cluster]))
        assert distance == pytest.approx(
            ((series_by_market[market] - centroids[cluster]) ** 2).sum(), abs=1e-8
        )
    return sum(row[3] for row in rows)


def test_approx_coverage_is_within_five_percent(spark, folder):
    delivered_keys = defaultdict(list)
    cumulative_keys = defaultdict(set)
    for dataset, market, retrieved_at, period in to_sorted_rows(
        run_reference_sql(folder, "delivered_dates")
    ):
        delivered_keys[dataset, month(retrieved_at.year, retrieved_at.month)].append(
            (market, period)
        )
    rows = to_sorted_rows(estimates.approx_delivery_coverage(spark, str(folder)))
    assert [row[:3] for row in rows] == [
        (*group, len(monthly_keys))
        for group, monthly_keys in sorted(delivered_keys.items())
    ]
    for dataset, retrieval_month, _, *approx_counts in rows:
        monthly_keys = set(delivered_keys[dataset, retrieval_month])
        cumulative_keys[dataset] |= monthly_keys
        exact_counts = [
            count
            for pairs in (monthly_keys, cumulative_keys[dataset])
            for count in (len(dict(pairs)), len(pairs))
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_rank_deficient_regression_returns_null(spark):
    def make_staging_df(dataset, year, rate_fn):
        rows = [
            staged(dataset, month(year, n), 1.0, rate_fn(market, n), market=market)
            for market in (1, 2)
            for n in range(1, 41)
        ]
        return create_df(spark, dataset.table, rows)

    regression_df = fits.wage_growth_regression(
        make_staging_df(WAGES, 2021, lambda _, n: n % 7),
        make_staging_df(CPI, 2020, lambda _, n: n / 10),
        make_staging_df(
            UNEMPLOYMENT,
            2021,
            lambda market, n: 4.1 if market == 1 else (3 * n + 7) / 10,
        ),
        create_df(
            spark,
            "market_id bigint, sector_code string",
            [(1, "flat"), (2, "collinear")],
        ),
    )
    assert to_sorted_rows(regression_df) == [
        (sector, 40, None, None, None, None) for sector in ("collinear", "flat")
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 6])
def test_small_input_returns_all_other_markets_as_peers(spark, count):
    series_by_market = generate_random_walks(count)
    assert_near_best_peers(
        find_nearest_peers(make_series_df(spark, series_by_market)), series_by_market
    )


def test_finds_peers_when_a_third_of_series_are_identical(spark):
    series_by_market = generate_random_walks(4500)
    series_by_market |= dict.fromkeys(range(1500), series_by_market[0])
    assert_near_best_peers(
        find_nearest_peers(make_series_df(spark, series_by_market)), series_by_market
    )


def test_peer_search_adds_trees_until_accurate_on_white_noise(spark):
    noise = np.random.default_rng(12).normal(size=(3000, 24))
    series_by_market = {
        market: (series - series.mean()) / series.std()
        for market, series in enumerate(noise)
    }
    assert_near_best_peers(
        find_nearest_peers(make_series_df(spark, series_by_market)), series_by_market
    )


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the size limits so a few thousand markets need two levels of splits, each with several slices."""
    monkeypatch.setattr(peers, "_CELL_SIZE", 128)
    monkeypatch.setattr(peers, "_FAN_OUT", 8)
    monkeypatch.setattr(peers, "_SLICE_SIZE", 500)


def test_cells_are_bounded_and_independent_of_partitioning_with_duplicate_series(
    spark, small_cells
):
    series_by_market = generate_random_walks(6000)
    series_by_market |= dict.fromkeys(range(2000), series_by_market[0])
    series_df = make_series_df(spark, series_by_market)
    coalesced_rows, repartitioned_rows = (
        to_sorted_rows(
            peers.partition_into_cells(df, len(series_by_market), range(2)),
            "tree",
            MARKET_ID,
            "cell",
        )
        for df in (series_df.coalesce(1), series_df.repartition(7))
    )
    assert coalesced_rows == repartitioned_rows
    assert [row[:2] for row in coalesced_rows] == [
        (tree, market) for tree in range(2) for market in sorted(series_by_market)
    ]
    cell_sizes = Counter((tree, cell) for tree, _, cell in coalesced_rows).values()
    assert 16 <= min(cell_sizes) and max(cell_sizes) <= 8 * 128


def test_finds_peers_with_multiple_split_levels(spark, small_cells):
    series_by_market = generate_random_walks(3000)
    assert_near_best_peers(
        find_nearest_peers(make_series_df(spark, series_by_market)), series_by_market
    )


def test_standardisation_keeps_only_complete_non_constant_series(spark):
    rates = {
        1: [1.0, 2.0, 3.0],
        2: [4.1, 4.1, 4.1],
        3: [1.0, None, 3.0],
        4: [1.0, 100.1, 3.0],
        5: [1.0, 2.0],
    }
    rows = [
        staged(UNEMPLOYMENT, month(2024, n + 1), 1.0, rate, market=market)
        for market in rates
        for n, rate in enumerate(rates[market])
    ]
    series_df = paths.build_standardised_paths(
        create_df(spark, UNEMPLOYMENT.table, rows), month(2024, 1), month(2024, 3)
    )
    assert to_sorted_rows(series_df) == [
        (1, pytest.approx([-math.sqrt(1.5), 0, math.sqrt(1.5)]))
    ]


def test_outlier_market_forms_singleton_cluster(spark):
    centroids = np.linalg.qr(np.random.default_rng(3).normal(size=(24, 6)))[
        0
    ].T * math.sqrt(24)
    noise = np.random.default_rng(4).normal(scale=0.001, size=(20_000, 24))
    series_by_market = {
        market: centroids[market % 5] + jitter for market, jitter in enumerate(noise)
    } | {20_000: centroids[5]}
    clusters_df = (
        cluster_paths(make_series_df(spark, series_by_market))
        .select("cluster_id", "cluster_size")
        .distinct()
    )
    assert to_sorted_rows(clusters_df) == [
        *[(cluster_id, 4000) for cluster_id in range(5)],
        (20_000, 1),
    ]


def test_clusters_do_not_depend_on_partitioning(spark):
    series_df = make_series_df(spark, generate_random_walks(1500))
    assert_tables_equal(
        cluster_paths(series_df.coalesce(1)),
        cluster_paths(series_df.repartition(7)),
        tolerance=0,
    )


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_fewer_distinct_series_than_clusters(spark, shapes):
    series_by_market = {
        shape_id * 10 + copy_id: series
        for shape_id, series in generate_random_walks(shapes).items()
        for copy_id in range(4)
    }
    assert assert_consistent_clusters(
        cluster_paths(make_series_df(spark, series_by_market)), series_by_market
    ) == pytest.approx(0, abs=1e-9)


def test_forecasts_beat_naive_baseline_without_data_leakage(spark, samples):
    holdout_start = month(2026, 1)
    unemployment_df = materialize(
        Catalog.of_deliveries(spark, str(samples / "sf0.01"))[UNEMPLOYMENT.table]
    )
    forecast_df = forecasts.forecast_rates(unemployment_df, holdout_start)
    *_, predicted, naive, actual = np.array(
        [row[2:] for row in to_sorted_rows(forecast_df) if row[4] is not None]
    ).T
    mean_abs_errors = np.abs(predicted - actual).mean(), np.abs(naive - actual).mean()
    assert mean_abs_errors[0] <= 0.7 * mean_abs_errors[1]
    assert to_sorted_rows(forecasts.forecast_errors(forecast_df))[0][
        1:
    ] == pytest.approx((len(actual), *mean_abs_errors))
    train_only_forecast_df = forecasts.forecast_rates(
        unemployment_df.filter(F.col("period") < holdout_start).repartition(5),
        holdout_start,
    )
    assert_tables_equal(
        train_only_forecast_df.drop("actual_pct"),
        forecast_df.drop("actual_pct"),
        tolerance=0,
    )


def test_predicts_tightening_without_data_leakage(spark, samples):
    holdout_start = month(2025, 1)
    vacancies_df = materialize(
        Catalog.of_deliveries(spark, str(samples / "sf0.01"))["fct_vacancies"]
    )
    predictions_df = forecasts.predict_tightening(vacancies_df, holdout_start)
    labels, probabilities = map(
        np.array, zip(*to_sorted_rows(predictions_df, "tightened", "probability"))
    )
    auc = (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2
    assert auc >= 0.8
    assert forecasts.prediction_quality(
        predictions_df
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)

    is_holdout = F.col("quarter_end") >= holdout_start
    masked_df = vacancies_df.withColumns(
        {
            name: F.when(is_holdout, 1.0).otherwise(F.col(name))
            for name in (OPEN_VACANCIES, TIGHTNESS)
        }
    )
    masked_predictions = dict(
        to_sorted_rows(
            forecasts.predict_tightening(masked_df, holdout_start).filter(
                "quarter_end = '2025-03-31'"
            ),
            MARKET_ID,
            "probability",
        )
    )
    assert (
        dict(
            to_sorted_rows(
                predictions_df.filter("quarter_end = '2025-03-31'"),
                MARKET_ID,
                "probability",
            )
        ).items()
        <= masked_predictions.items()
    )
