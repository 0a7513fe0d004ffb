"""Reader for API responses that a downloader has saved as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workgauge.sources import files
from workgauge.sources.tables import SCHEMAS

FIRST_PAGE_MARKER = "first@"


def read_page_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the API pages under a directory into the `api_pages` schema. Two layouts are supported.

    A `.jsonl` file contains one page per line, as an object matching that schema. Use this layout for bulk loads.

    A `.json` file contains one raw response body, with its metadata encoded in the path:

        market_id=1/table_id=86141ENG/resource_name=TypedDataSet/request_id=7/<encoded_url>.json

    The filename is the percent-encoded URL, prefixed with `first@` for the first page of a request.
    The file's modification time is used as `fetched_at`.
    """
    files.require_path(spark, input_dir)
    jsonl_pages_df = spark.read.schema(SCHEMAS["api_pages"]).json(
        input_dir, mode="FAILFAST", recursiveFileLookup=True, pathGlobFilter="*.jsonl"
    )
    json_files_df = spark.read.format("binaryFile").load(
        input_dir, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    encoded_url = F.regexp_extract(
        "path", rf"/(?:{FIRST_PAGE_MARKER})?([^/]*)\.json$", 1
    )
    return jsonl_pages_df.unionByName(
        json_files_df.select(
            F.xxhash64("path").alias("page_id"),
            files.extract_partition_value("path", "request_id")
            .cast("long")
            .alias("request_id"),
            files.extract_partition_value("path", "market_id")
            .cast("long")
            .alias("market_id"),
            files.extract_partition_value("path", "table_id").alias("table_id"),
            files.extract_partition_value("path", "resource_name").alias(
                "resource_name"
            ),
            F.url_decode(encoded_url).alias("url"),
            F.col("path").rlike(f"/{FIRST_PAGE_MARKER}[^/]*$").alias("is_first"),
            F.col("modificationTime").alias("fetched_at"),
            F.col("content").cast("string").alias("body"),
        )
    )
