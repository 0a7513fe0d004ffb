"""Operators for the catalogue's area hierarchy and market successor chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    MARKET_ID,
    OPEN_VACANCIES,
    TIGHTNESS,
    UNEMPLOYED,
    ALL_SECTORS_CODE,
)
from workgauge.functions.exact import exact_sum
from workgauge.functions.indicators import tightness_terms
from workgauge.operators.chains import (
    ENDED,
    SMALL_GROUP_THRESHOLD,
    resolve_chain_ends,
    traverse_chains,
)


def build_area_closure(
    areas: DataFrame, small_hierarchy: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Build a closure table that pairs each `area_id` with itself and each of its ancestors as `enclosing_id`."""
    nodes = areas.select(
        F.lit("areas").alias("hierarchy"),
        F.col("area_id").alias("node"),
        F.col("parent_area_id").alias("next_node"),
        F.lit(True).alias("is_start"),
        "area_level",
    )
    return traverse_chains(nodes, "hierarchy", small_hierarchy).select(
        F.col("origin").alias("area_id"),
        F.col("node").alias("enclosing_id"),
        "area_level",
    )


def compute_area_tightness(
    vacancy_facts: DataFrame, markets: DataFrame, areas: DataFrame
) -> DataFrame:
    """Roll up vacancy and unemployment counts through the area hierarchy and compute tightness from the totals.

    Whole-economy markets are excluded to avoid double counting their sectors.
    """
    count_cols = [OPEN_VACANCIES, UNEMPLOYED]
    sum_exprs = [exact_sum(name).alias(name) for name in count_cols]
    sector_markets = markets.filter(
        ~F.col("sector_code").eqNullSafe(ALL_SECTORS_CODE)
    ).select(MARKET_ID, "area_id")
    # Pre-aggregate by each market's own area so that only the totals are joined to the closure table.
    area_totals = (
        vacancy_facts.filter((F.col(OPEN_VACANCIES) >= 0) & (F.col(UNEMPLOYED) >= 0))
        .join(sector_markets, MARKET_ID)
        .groupBy("area_id", "quarter_end")
        .agg(F.count("*").alias("markets"), *sum_exprs)
    )
    return (
        area_totals.join(build_area_closure(areas), "area_id")
        .groupBy(F.col("enclosing_id").alias("area_id"), "quarter_end", "area_level")
        .agg(F.sum("markets").alias("markets"), *sum_exprs)
        .withColumn(TIGHTNESS, F.try_divide(*tightness_terms(*map(F.col, count_cols))))
    )


def resolve_successors(markets: DataFrame) -> DataFrame:
    """Resolve each market's successor chain and classify it as unreplaced, replaced, dangling or circular."""
    chain_ends = resolve_chain_ends(
        markets.select(
            F.col(MARKET_ID).alias("node"), F.col("successor_id").alias("next_node")
        )
    )
    outcome = (
        F.when(F.col("outcome") != ENDED, F.col("outcome"))
        .when(F.col("hops") == 0, "unreplaced")
        .otherwise("replaced")
    )
    return chain_ends.select(
        F.col("node").alias(MARKET_ID),
        outcome.alias("outcome"),
        F.col("last_node").alias("final_market_id"),
        "hops",
    )
