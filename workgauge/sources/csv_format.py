"""The CSV dialect used for staging files and report extracts.

UTF-8 with a header, doubled quotes, ISO dates, UTC timestamps, untrimmed whitespace and nulls as empty fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from workgauge.functions.periods import TIMESTAMP_FORMAT

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_csv(
    rows: DataFrame, output_dir: str, by: Sequence[str] = (), **options: str
) -> None:
    """Write CSV part files to a new directory. Sort order is preserved when they are read in filename order.

    `by` lists the partition columns, which are stored in subdirectory names instead of in the files.
    """
    writer = rows.write.options(
        **_CSV_OPTIONS,
        **options,
        dateFormat="yyyy-MM-dd",
        timestampFormat=TIMESTAMP_FORMAT
    )
    writer.partitionBy(list(by)).csv(output_dir)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed line."""
    # Use a null marker that matches no field, so only unquoted empty fields are null and "" stays an empty string.
    options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(paths)
