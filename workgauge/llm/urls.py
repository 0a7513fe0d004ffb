"""URL filtering with static rules and a learned tree of path templates. Uses only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.llm.joins import salted_left_join
from workgauge.sources.scratch import materialize

_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An `allow` or `block` rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    A segment with fewer than `min_pages` pages becomes a wildcard. One with at least `min_labels` labels is merged
    with its siblings if its bad-page rate is within `max_z` standard errors of theirs. Beyond `max_depth` levels, a
    branch collapses into one template. Each template's rate is smoothed towards the corpus rate with a pseudo-count
    of `smoothing` pages, and the template is blocked if the result is at least `min_purity`.
    """

    min_pages: int = 10
    min_labels: int = 5
    max_z: float = 2.0
    max_depth: int = 8
    smoothing: float = 4.0
    min_purity: float = 0.7


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block every row of `pages`, which has `page_id`, `url` and a nullable `is_bad` label.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The longest matching rule applies,
    with ties going to the first. If none matches, a page is blocked when its template reaches `settings.min_purity`.

    Null or malformed URLs get an empty host and path and share one template. Duplicate rows are classified and
    counted separately. Without labels, no template is blocked. Empty input returns an empty result.
    """
    parsed = pages.select(
        "page_id",
        "is_bad",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    parsed = materialize(parsed.withColumn("shape", _normalize_path(F.col("path"))))
    templates = learn_templates(parsed, settings).select(
        "host", "shape", "template", "purity"
    )
    scored = salted_left_join(
        parsed, templates, ["host", "shape"], spread_by="page_id", rows=parsed.count()
    )
    rule = _longest_matching_rule(rules)
    template_verdict = F.when(
        F.col("purity") >= settings.min_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def learn_templates(
    parsed: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template` and its `purity` (smoothed bad-page rate) for each `host` and path `shape`.

    The trees for all hosts are built together, one level at a time, so branches below merged segments pool their
    pages. Pages are pre-aggregated by shape and never grouped by host alone.
    """
    paths = materialize(
        parsed.groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        .withColumn("template", F.col("host"))
    )
    depth = F.size(F.split("shape", "/")) - 1
    row_count, max_path_depth, bad_rate = paths.agg(
        F.count("*"), F.max(depth), F.try_divide(F.sum("bad"), F.sum("labelled"))
    ).first()
    for level in range(1, min(max_path_depth or 0, settings.max_depth) + 1):
        paths = materialize(_extend_templates(paths, level, row_count, settings))
    paths = paths.withColumn(
        "template",
        F.concat_ws("/", "template", F.when(depth > settings.max_depth, "**")),
    )
    # Cap the prior so that blocking a template requires its own evidence, even in a corpus of mostly bad pages.
    prior = min(bad_rate or 0.0, 0.5)
    purity = (F.sum("bad") + settings.smoothing * prior) / (
        F.sum("labelled") + settings.smoothing
    )
    purities = paths.groupBy("template").agg(purity.alias("purity"))
    return salted_left_join(
        paths, purities, ["template"], spread_by="shape", rows=row_count
    )


def _extend_templates(
    paths: DataFrame, level: int, row_count: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at `level` to each template: `*` if rare, `{alike}` if merged, otherwise the literal."""
    paths = paths.withColumn("segment", F.get(F.split("shape", "/"), level))
    branches = materialize(
        paths.filter(F.isnotnull("segment"))
        .groupBy("template", "segment")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .filter(F.col("pages") >= settings.min_pages)
    )
    parents = branches.groupBy("template").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad")
    )
    name = (
        F.when(_is_similar_to_siblings(settings), "{alike}")
        .otherwise(F.col("segment"))
        .alias("name")
    )
    names = salted_left_join(
        branches, parents, ["template"], spread_by="segment", rows=row_count
    ).select("template", "segment", name)
    joined = salted_left_join(
        paths, names, ["template", "segment"], spread_by="shape", rows=row_count
    )
    next_segment = F.when(F.isnotnull("segment"), F.coalesce("name", F.lit("*")))
    return joined.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        F.concat_ws("/", "template", next_segment).alias("template"),
    )


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Compare a branch's bad-page rate with that of its siblings using a two-proportion z-test."""
    branch_count = F.col("labelled")
    parent_count = F.col("all_labelled")
    pooled_rate = F.try_divide("all_bad", parent_count)
    std_error = F.sqrt(
        branch_count
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - F.try_divide(branch_count, parent_count))
    )
    has_enough_labels = (
        F.least(branch_count, parent_count - branch_count) >= settings.min_labels
    )
    return has_enough_labels & (
        F.abs(F.col("bad") - branch_count * pooled_rate) <= settings.max_z * std_error
    )


def _normalize_path(path: Column) -> Column:
    """Replace variable parts of the path with placeholders: `{id}` for digests and UUIDs, `{n}` for numbers."""
    return F.regexp_replace(
        F.regexp_replace(path, "[0-9A-Fa-f-]{16,}+", "{id}"), "[0-9]+", "{n}"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
