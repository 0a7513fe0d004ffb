"""Traversal of linked chains of any length, such as next pages, parent areas and successor series.

Each row has a unique `node` and points to at most one `next_node`, which may not exist. Long chains are
traversed by pointer doubling: each iteration self-joins the links, so n hops take about log2(n) iterations.
Each iteration is materialized in the shared checkpoint directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.operators.frames import union_all
from workgauge.operators.skew import find_hot_keys, salted_join
from workgauge.sources.scratch import materialize, materialize_with_metrics

ENDED = "ended"
DANGLING = "dangling"
CIRCULAR = "circular"

SMALL_GROUP_THRESHOLD = 1000
ROWS_PER_SALT_BUCKET = 1_000_000


def resolve_chain_ends(
    nodes: DataFrame, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return each node's chain `outcome` and, if the chain terminates, its `last_node` and `hops`."""
    edges = nodes.filter(F.isnotnull("next_node")).select(
        "node", F.col("next_node").alias("last_node")
    )
    targets = nodes.select(
        F.col("node").alias("last_node"), F.isnull("next_node").alias("is_end")
    )
    chains = _join_targets(
        edges, targets, ["last_node"], "left", "node", rows_per_slice
    ).select(
        "node",
        "last_node",
        F.lit(1).cast("long").alias("hops"),
        F.when(F.isnull("is_end"), DANGLING)
        .when(F.col("is_end"), ENDED)
        .alias("outcome"),
    )
    prev_unresolved = None
    while True:
        chains, metrics = materialize_with_metrics(
            chains, open=F.count_if(F.isnull("outcome"))
        )
        # An acyclic chain resolves at least one node per iteration, so once progress stops the rest lead to cycles.
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
        chains = _double_pointers(
            chains, rows_per_slice if prev_unresolved > rows_per_slice else None
        )

    has_ended = F.col("outcome") == ENDED
    resolved = chains.select(
        "node",
        F.coalesce("outcome", F.lit(CIRCULAR)).alias("outcome"),
        F.when(has_ended, F.col("last_node")).alias("last_node"),
        F.when(has_ended, F.col("hops")).alias("hops"),
    )
    return resolved.union(
        nodes.filter(F.isnull("next_node")).select(
            "node", F.lit(ENDED), "node", F.lit(0)
        )
    )


def traverse_chains(
    nodes: DataFrame, group_col: str, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return the rows reachable from each `is_start` row, with their `origin` and zero-based `position`.

    Links are scoped to `group_col`. Traversal stops at a null link, a missing node or an already visited node.
    Groups of up to `small_group_threshold` rows are traversed in a single pass, larger ones by pointer doubling.
    """
    large_groups = (
        nodes.groupBy(group_col)
        .count()
        .filter(F.col("count") > small_group_threshold)
        .select(group_col)
    )
    if large_groups.isEmpty():
        return _traverse_small_groups(nodes, group_col)
    large_groups = materialize(large_groups)
    small_paths = _traverse_small_groups(
        nodes.join(large_groups, group_col, "left_anti"), group_col
    )
    return small_paths.unionByName(
        _traverse_by_doubling(
            materialize(nodes.join(large_groups, group_col, "left_semi")), group_col
        )
    )


def _double_pointers(chains: DataFrame, rows_per_slice: int | None) -> DataFrame:
    suffixes = chains.select(
        F.col("node").alias("last_node"),
        F.struct("last_node", "hops", "outcome").alias("rest"),
    )
    unresolved = chains.filter(F.isnull("outcome"))
    extended = _join_targets(
        unresolved, suffixes, ["last_node"], "inner", "node", rows_per_slice
    ).select(
        "node",
        "rest.last_node",
        (F.col("hops") + F.col("rest.hops")).alias("hops"),
        "rest.outcome",
    )
    return chains.filter(F.isnotnull("outcome")).unionByName(extended).hint("rebalance")


def _join_targets(
    sources: DataFrame,
    targets: DataFrame,
    on: list[str],
    how: str,
    salt_by: str,
    rows_per_slice: int | None,
) -> DataFrame:
    """Join rows to their target nodes. Targets may be skewed, so salt hot keys unless `rows_per_slice` is None."""
    if rows_per_slice is None:
        return sources.join(targets, on, how)
    return salted_join(
        sources,
        targets,
        on,
        how,
        hot=find_hot_keys(sources, on, rows_per_slice),
        spread_by=salt_by,
    )


def _traverse_small_groups(nodes: DataFrame, group_col: str) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_index = F.element_at("successors", F.element_at(path, -1))
        is_unvisited = (next_index > 0) & ~F.array_contains(path, next_index)
        return F.when(is_unvisited, F.array_append(path, next_index)).otherwise(path)

    # Within a group, nodes are identified by their one-based index in `members`.
    member_cols = [name for name in nodes.columns if name != group_col]
    groups = nodes.groupBy(group_col).agg(
        F.collect_list(F.struct(*member_cols)).alias("members")
    )
    starts = F.transform(
        "members", lambda member, index: F.when(member["is_start"], index + 1)
    )
    successors = F.transform(
        "members.next_node",
        lambda link: F.array_position("members.node", link).cast("int"),
    )
    traversals = groups.withColumn("successors", successors).withColumn(
        "start", F.explode(F.array_compact(starts))
    )
    path = F.aggregate("members", F.array("start"), extend_path)
    return traversals.select(
        group_col,
        F.element_at("members.node", F.col("start")).alias("origin"),
        F.posexplode(
            F.transform(path, lambda index: F.element_at("members", index))
        ).alias("position", "met"),
    ).select(group_col, "origin", F.col("position").cast("long"), "met.*")


def _traverse_by_doubling(nodes: DataFrame, group_col: str) -> DataFrame:
    node_keys = [group_col, "node"]
    visit_keys = [group_col, "origin", "node"]
    # `jumps` maps each node to the node `stride` hops ahead, and `active` holds the first `stride`
    # nodes of every traversal still in progress.
    jumps = nodes.filter(F.isnotnull("next_node")).select(*node_keys, "next_node")
    starts = nodes.filter("is_start").withColumns(
        {"origin": F.col("node"), "position": F.lit(0).cast("long")}
    )
    active = starts.select(*visit_keys, "position")
    visited, stride = [active], 1
    while True:
        reached = _join_targets(
            active, jumps, node_keys, "inner", "origin", ROWS_PER_SALT_BUCKET
        ).select(
            group_col,
            "origin",
            F.col("next_node").alias("node"),
            (F.col("position") + stride).alias("position"),
        )
        new_visits = (
            reached.groupBy(*visit_keys)
            .agg(F.min("position").alias("position"))
            .join(active, visit_keys, "left_anti")
        )
        new_visits, metrics = materialize_with_metrics(
            new_visits, farthest=F.max("position")
        )
        visited.append(new_visits)
        stride *= 2
        if metrics["farthest"] != stride - 1:
            return _join_targets(
                union_all(visited),
                nodes,
                node_keys,
                "inner",
                "origin",
                ROWS_PER_SALT_BUCKET,
            )
        active = union_all(visited).join(
            new_visits.filter(F.col("position") == stride - 1),
            [group_col, "origin"],
            "left_semi",
        )
        midpoints = jumps.select(
            group_col, F.col("node").alias("source"), F.col("next_node").alias("node")
        )
        doubled = _join_targets(
            midpoints, jumps, node_keys, "inner", "source", ROWS_PER_SALT_BUCKET
        )
        jumps = materialize(
            doubled.select(group_col, F.col("source").alias("node"), "next_node")
        )
