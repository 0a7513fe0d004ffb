"""Helpers for joining small per-key results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.operators.skew import find_hot_keys, salted_join
from workgauge.sources.scratch import materialize
from workgauge.sources.sizes import broadcast_if_small

_MIN_ROWS_PER_SALT = 100


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count, which Parquet metadata provides without a scan."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def salted_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, spread_by: str, rows: int
) -> DataFrame:
    """Left-join `right` to `left` (at most `rows` rows), salting every key that would fill half a partition."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(
        left, on, max(rows // (2 * num_partitions), _MIN_ROWS_PER_SALT)
    )
    return salted_join(left, right, on, "left", hot=hot_keys, spread_by=spread_by)


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return F.xxhash64(text).alias("text_hash")


def filter_by_list(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the documents listed in `doc_keys`, preserving all columns.

    `doc_keys` has `doc_id` and a hash `x_hash` for each additional column `x` to match on. Its rows are therefore
    fixed-width, so the row count determines whether it can be broadcast to avoid shuffling the text.
    """
    doc_keys, count = materialize_and_count(doc_keys)
    hash_columns = [name for name in doc_keys.columns if name != "doc_id"]
    hash_conditions = [
        F.xxhash64(docs[name.removesuffix("_hash")]) == doc_keys[name]
        for name in hash_columns
    ]
    return docs.join(
        broadcast_if_small(doc_keys, count),
        [docs["doc_id"].eqNullSafe(doc_keys["doc_id"]), *hash_conditions],
        how,
    )
