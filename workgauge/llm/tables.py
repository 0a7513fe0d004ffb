"""Reader for the corpus tables, each stored as `<name>.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from workgauge.sources import files


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` without enforcing a schema."""
    return spark.read.parquet(files.require_path(spark, f"{folder}/{name}.parquet"))
