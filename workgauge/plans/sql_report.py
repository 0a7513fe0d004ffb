"""Run ad hoc Spark SQL queries against the staging tables and models."""

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from workgauge.errors import InvalidInput, NotFound
from workgauge.plans.catalog import STAGING
from workgauge.sources import files

_QUOTED_OR_COMMENT = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*+|/\*(?:(?!\*/).)*\*/"""
)
_FINAL_SEMICOLON = r";(?=(?:\s|--[^\n]*+|/\*(?:(?!\*/).)*\*/)*\Z)"
_QUALIFIED_NAME = r"(?<![\w.])(?P<a>`?)(?P<schema>staging|analytics)(?P=a)\s*\.\s*(?P<b>`?)(?P<table>\w+)(?P=b)"
_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n]*+|/\*(?:(?!\*/).)*\*/)*+"


def run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single query against `tables`, whose names may be qualified with their `staging` or `analytics` schema.

    The SQL is first parsed as a query, which rejects DML and DDL statements. The tables are then exposed as CTEs,
    so the session's existing views are not modified. This prevents accidental changes; it is not a security
    boundary.
    """
    sql = re.sub(f"(?s)({_QUOTED_OR_COMMENT})|{_FINAL_SEMICOLON}", r"\1", sql)
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
        query, referenced_tables = _bind_table_names(sql, tables)
        if not referenced_tables:
            return spark.sql(query)
        ctes = ", ".join(
            f"`{name}` AS (SELECT * FROM {{table{index}}})"
            for index, name in enumerate(referenced_tables)
        )
        query = f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')}\n)"
        return spark.sql(
            query,
            **{
                f"table{index}": df
                for index, df in enumerate(referenced_tables.values())
            },
        )
    except ParseException as error:
        raise InvalidInput(
            f"not a single read-only query: {str(error).strip().splitlines()[0]}"
        ) from error
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        missing_table = error.getMessageParameters()["relationName"]
        raise NotFound(
            f"there is no table {missing_table}; choose from {', '.join(tables)}"
        ) from error


def run_sql_file(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Read a query from a file and execute it with `run_sql`."""
    return run_sql(spark, files.read_text(spark, path), tables)


def read_bundled_report(name: str) -> str:
    """Return the SQL of a report bundled with the library."""
    return (
        resources.files(__package__)
        .joinpath("reports", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _bind_table_names(
    sql: str, tables: Mapping[str, DataFrame]
) -> tuple[str, dict[str, DataFrame]]:
    """Strip schema qualifiers and return the rewritten query with its referenced tables, keyed by name.

    A qualified name is replaced with the bare table name, so it still works as a column qualifier. If the query may
    define a CTE with that name, an alias that cannot be shadowed is used instead. Names with the wrong schema are
    left unchanged and fail to resolve.
    """
    referenced_tables = {
        name: tables[name]
        for name in tables
        if re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE)
    }

    def bind_reference(match: re.Match) -> str:
        schema = (match["schema"] or "").lower()
        name = (match["table"] or "").lower()
        if name not in referenced_tables or schema != (
            "staging" if name in STAGING else "analytics"
        ):
            return match[0]
        alias = (
            f"{schema} {name}"
            if re.search(
                rf"(?is)\b{name}`?{_WHITESPACE_OR_COMMENTS}(?:AS{_WHITESPACE_OR_COMMENTS})?\(",
                sql,
            )
            else name
        )
        referenced_tables[alias] = referenced_tables[name]
        return f"`{alias}`"

    return (
        re.sub(f"(?is){_QUALIFIED_NAME}|{_QUOTED_OR_COMMENT}", bind_reference, sql),
        referenced_tables,
    )
