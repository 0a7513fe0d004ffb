"""Read and write staging CSV: landed single-market files and multi-market transform output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID, Dataset
from workgauge.functions.columns import evaluate_once
from workgauge.functions.csv_values import split_lines, cast_field
from workgauge.operators import loading
from workgauge.sources import files, sizes
from workgauge.sources.csv_format import write_csv
from workgauge.sources.scratch import materialize_with_metrics

# Keep bundles to about 4 MB of text, since each is read whole to assign line numbers.
LINES_PER_BUNDLE = 50_000

_IDS_HEADER = f"snapshot_id,{MARKET_ID},"


def read_csv_folder(
    spark: SparkSession, folder: str, dataset: Dataset, market_id: int | None = None
) -> DataFrame:
    """Read the `.csv` files under a directory into the `staging_files` schema.

    Each file contains one market's history. The market comes from a `market_id=<id>` partition in the path, falling
    back to the `market_id` argument. The file's modification time is used as `landed_at`. Transform output is skipped.
    """
    files_df = spark.read.format("binaryFile").load(
        files.require_path(spark, folder),
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    return files_df.filter(
        ~F.col("content").cast("string").startswith(_IDS_HEADER)
    ).select(
        F.xxhash64("path").alias("file_id"),
        files.extract_partition_value("path", MARKET_ID, market_id)
        .cast("long")
        .alias(MARKET_ID),
        F.lit(dataset.name).alias("dataset"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def read_transformed_lines(
    spark: SparkSession, folders: list[str], dataset: Dataset
) -> DataFrame:
    """Read transform output as data lines for the loader, treating each snapshot as one file.

    Each line has the snapshot and market ids before the staging columns. Snapshots without a market id
    are dropped because they cannot replace any market's rows.
    """
    return _parse_transformed_lines(spark.read.text(folders), dataset)


def read_landed_lines(
    spark: SparkSession, path: str, dataset: Dataset, market_id: int | None = None
) -> DataFrame:
    """Read the data lines of all `.csv` files at `path`, detecting single-market or transform format by header."""
    single_market_df = loading.data_lines(
        read_csv_folder(spark, path, dataset, market_id)
    )
    text_df = _read_csv_text(spark, path)
    paths_df = text_df.filter(F.col("value").startswith(_IDS_HEADER)).select(
        "file_path"
    )
    return single_market_df.unionByName(
        _parse_transformed_lines(
            text_df.join(paths_df, "file_path", "left_semi"), dataset
        )
    )


def write_market_files(rows: DataFrame, dataset: Dataset, folder: str) -> DataFrame:
    """Write staging rows with a `file_id` as CSV to a new directory and return the written data lines.

    The CSV contains only the staging columns. Creating and listing one small file per market would take longer than
    loading its lines, so markets are stored contiguously in bundles, with an index of each market's line range:

        <folder>/lines/bundle=<number>/part-....csv
        <folder>/index/part-....parquet    bundle, market_id, file_id, first_line, last_line; the header is line 0
    """
    rows, metrics = materialize_with_metrics(
        rows.select(MARKET_ID, "file_id", *dataset.columns), lines=F.count("*")
    )
    num_bundles = metrics["lines"] // LINES_PER_BUNDLE + 1
    keys = [MARKET_ID, "file_id"]
    bundled_df = rows.withColumn(
        "bundle", F.pmod(F.xxhash64(*keys), F.lit(num_bundles))
    )
    sorted_df = bundled_df.repartition(num_bundles, "bundle").sortWithinPartitions(
        "bundle", *keys, dataset.date
    )
    write_csv(
        sorted_df.drop(*keys), f"{folder}/lines", by=["bundle"], maxRecordsPerFile="0"
    )

    last_line = F.sum("count").over(Window.partitionBy("bundle").orderBy(*keys))
    line_range = {"first_line": last_line - F.col("count") + 1, "last_line": last_line}
    bundled_df.groupBy("bundle", *keys).count().withColumns(line_range).drop(
        "count"
    ).write.parquet(f"{folder}/index")
    return read_market_files(
        rows.sparkSession, folder, dataset, sizes.estimate_partitions(metrics["lines"])
    )


def read_market_files(
    spark: SparkSession, folder: str, dataset: Dataset, partitions: int | None = None
) -> DataFrame:
    """Read the data lines written by `write_market_files`, using each row's retrieval time as `landed_at`.

    Fail if a bundle's line count does not match the index, because lines would be assigned to the wrong market.
    """
    join_keys = ["bundle", "number"]
    bundles_df = _read_csv_text(spark, f"{folder}/lines", wholetext=True).select(
        files.extract_partition_value("file_path", "bundle")
        .cast("long")
        .alias("bundle"),
        "value",
    )
    lines_df = bundles_df.select(
        "bundle", F.posexplode(split_lines("value")).alias("number", "line")
    )
    data_df = lines_df.filter((F.col("number") > 0) & (F.col("line") != ""))
    index_df = spark.read.parquet(f"{folder}/index").select(
        "bundle",
        F.explode(F.sequence("first_line", "last_line")).alias("number"),
        "file_id",
        MARKET_ID,
    )
    data_df, index_df = (
        sizes.repartition_if_large(df, partitions, *join_keys)
        for df in (data_df, index_df)
    )
    index_error = F.raise_error(
        F.format_string(
            "bundle %d in %s does not match its index", "bundle", F.lit(folder)
        )
    )
    line_with_ids = F.format_string("%d,%d,%s", "file_id", MARKET_ID, "line")
    value = evaluate_once(
        F.when(F.isnull("line") | F.isnull("file_id"), index_error).otherwise(
            line_with_ids
        )
    )
    return _parse_transformed_lines(
        data_df.join(index_df, join_keys, "full").select(value.alias("value")), dataset
    )


def _read_csv_text(
    spark: SparkSession, path: str, wholetext: bool = False
) -> DataFrame:
    text_df = spark.read.text(
        path, wholetext, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return text_df.select("value", "_metadata.file_path")


def _parse_transformed_lines(text: DataFrame, dataset: Dataset) -> DataFrame:
    parts = F.split("value", ",", 3)
    return text.select(
        F.get(parts, 0).try_cast("long").alias("file_id"),
        F.get(parts, 1).try_cast("long").alias(MARKET_ID),
        F.lit(dataset.name).alias("dataset"),
        cast_field(F.substring_index("value", ",", -1), "timestamp").alias("landed_at"),
        F.get(parts, 2).alias("line"),
    ).dropna(subset=["file_id", MARKET_ID])
