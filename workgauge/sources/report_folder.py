"""CSV extracts at fixed paths, for reporting tools that cannot resolve versioned warehouse releases."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from workgauge.session import run_concurrently
from workgauge.sources import files
from workgauge.sources.csv_format import write_csv


class ReportFolder:
    """A directory that stores each extract at `<name>/part-*.csv`, a path that is stable across exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the directory path of an extract."""
        return f"{self.root}/{files.validate_folder_name(name)}"

    def replace(self, extracts: Mapping[str, DataFrame]) -> None:
        """Write all extracts to a staging directory, then swap them in. Roll back if the swap is interrupted.

        Nothing is deleted: replaced extracts are archived in `_exports/<id>/previous`.
        """
        staging_dir = f"{self.root}/_exports/{uuid.uuid4().hex}"
        moves = []
        for name in extracts:
            if files.exists(self.spark, self.path(name)):
                moves.append((self.path(name), f"{staging_dir}/previous/{name}"))
            moves.append((f"{staging_dir}/new/{name}", self.path(name)))
        writes = {
            name: partial(write_csv, df, f"{staging_dir}/new/{name}")
            for name, df in extracts.items()
        }
        run_concurrently(self.spark, writes)
        completed_moves = []
        try:
            for source, target in moves:
                files.move(self.spark, source, target)
                completed_moves.append((source, target))
        except BaseException:
            for source, target in reversed(completed_moves):
                files.move(self.spark, target, source)
            raise
