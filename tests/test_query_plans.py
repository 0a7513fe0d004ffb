"""Tests that physical query plans have the properties needed to scale."""

import re

import pytest

from tests.support import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled, so only the library's size-bounded broadcasts apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(large, samples, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](large, str(samples / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain_query


def count_bounded_joins(plan: str) -> int:
    """Count the joins against size-checked latest-delivery keys or row-limited hot keys in a plan."""
    delivery_joins = re.findall(
        r"BroadcastHashJoin \[market_id#\w+, retrieved_at_utc#\w+\].*LeftSemi", plan
    )
    delivery_limits = re.findall(
        r"TakeOrderedAndProject\(limit=1000.*retrieved_at_utc", plan
    )
    return plan.count("TakeOrderedAndProject(limit=1000") + (
        0 if delivery_limits else len(delivery_joins)
    )


def shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\),", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "dashboard_monthly_trends",
        "dim_month",
        "quality_gate",
        "year_over_year_change",
        "load_summary",
        "delivery_changes",
        "real_wage_as_of",
        "tightest_markets_by_area",
        "enforce_table_contract",
        "extract_series",
    ],
)
def test_execution_stays_distributed_and_in_jvm(plan, name):
    query_plan = plan(name)
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|Arrow", query_plan
    )
    assert query_plan.count("BroadcastExchange") == count_bounded_joins(query_plan)


def test_latest_delivery_selection_uses_bounded_scan_without_shuffle(plan):
    query_plan = plan("dim_month")
    assert shuffle_keys(query_plan) == ["market_id"]
    assert (
        len(
            re.findall(
                r"(?:monthly|quarterly)\.parquet.*GreaterThanOrEqual\(retrieved_at_utc",
                query_plan,
            )
        )
        == 4
    )


def test_latest_observation_does_not_rescan_sources(plan):
    assert not re.search("_monthly|_quarterly", plan("latest_observation"))


@pytest.mark.parametrize(
    "name", ["monthly_measures", "revision_history", "rejected_snapshots"]
)
def test_hot_keys_are_split_and_broadcasts_are_bounded(plan, name):
    query_plan = plan(name)
    assert query_plan.count("BroadcastExchange") == count_bounded_joins(query_plan)
    assert "TakeOrderedAndProject(limit=1000" in query_plan
    assert not re.search("SinglePartition|NestedLoop|Cartesian", query_plan)


@pytest.mark.parametrize(
    "name",
    [
        "fct_wages_prices",
        "fct_vacancies",
        "fct_labour_market_periodic",
        "agg_wages_prices_annual",
        "dashboard_monthly_trends",
        "dashboard_quarterly_tightness",
        "labour_market_annual_summary",
        "vacancy_tightness_annual_summary",
        "real_wage_squeezes",
    ],
)
def test_sources_share_single_shuffle_by_market(plan, name):
    assert shuffle_keys(plan(name)) == ["market_id"]


def test_kpi_joins_reuse_existing_partitioning(plan):
    assert shuffle_keys(plan("dashboard_kpis")) == ["market_id"] * 4


def test_unused_columns_are_pruned(plan):
    schemas = " ".join(re.findall("ReadSchema: (.*)", plan("agg_wages_prices_annual")))
    assert "yoy_pct" in schemas and not re.search("status|source|index", schemas)


def test_filters_are_pushed_down(plan):
    assert "LessThan(retrieved_at_utc" in plan("check_alignment")
    assert "EqualTo(resource_name,TypedDataSet)" in plan("decode_period_keys")


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search("WindowGroupLimit.*3, Partial", plan("tightest_markets_by_area"))
    assert re.search(
        "WindowGroupLimit.*quarter_end.*2, Partial", plan("dashboard_kpis")
    )


def test_page_json_is_not_reparsed_for_filters(plan):
    assert sum("from_json" in line for line in plan("extract_series").splitlines()) == 1
