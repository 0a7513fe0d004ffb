"""Brute-force DuckDB reference SQL for the corpus queries, without hashes, buckets or fingerprints."""

from collections.abc import Callable
from pathlib import Path


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL statement that reproduces `query` over the corpus tables, or None if there is none."""
    path = Path(__file__).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
