"""Atomic publication of Parquet, CSV and JSON Lines tables.

Overwriting a folder deletes the old files before the new ones exist. To avoid this, every write goes to
a new folder, and a small numbered release manifest then lists the folders that make up each table:

    <root>/<table>/<run>-<attempt>/part-...
    <root>/_releases/<number>.json

Readers use the latest release, so they see all of a job's tables or none, and an interrupted job leaves
only unreferenced folders. Data is never overwritten or deleted. Concurrent writers are supported
if the file system rejects a rename onto an existing file, as HDFS does.
"""

import itertools
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workgauge.errors import InvalidInput, NotFound, PublishConflict
from workgauge.session import run_concurrently
from workgauge.sources import csv_format, files
from workgauge.sources.scratch import new_scratch_path
from workgauge.sources.sizes import broadcast_if_small

# Optional Boolean tombstone column in merge input: marks the row's key as deleted.
REMOVED = "_removed"
# Compact a table after this many merges to keep reads cheap.
MAX_PATCHES = 16

_PATCH_NUMBER = "_patch"


@dataclass(frozen=True)
class Table:
    """Table metadata, with paths relative to the root. Each patch replaces all earlier rows with matching `keys`."""

    format: str
    schema: dict
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    patched_keys: int = 0

    def read(self, warehouse: "Warehouse") -> DataFrame:
        """Read the table, applying any patches (merge-on-read)."""
        spark = warehouse.spark
        schema = StructType.fromJson(self.schema)
        paths = [warehouse.path(folder) for folder in self.folders]
        if self.format == "csv":
            return csv_format.read_csv(spark, paths, schema)
        base_df = spark.read.schema(schema).format(self.format).load(paths)
        if not self.patches:
            return base_df
        patch_schema = (
            StructType.fromJson(self.schema)
            .add(REMOVED, "boolean")
            .add(_PATCH_NUMBER, "integer")
        )
        patches_df = spark.read.schema(patch_schema).parquet(
            *map(warehouse.path, self.patches)
        )
        latest_patch_df = patches_df.groupBy(*self.keys).agg(
            F.max(_PATCH_NUMBER).alias(_PATCH_NUMBER)
        )
        latest_patch_df = broadcast_if_small(latest_patch_df, self.patched_keys)
        unchanged_df = base_df.join(latest_patch_df, self.keys, "left_anti")
        if len(self.patches) > 1:
            patches_df = patches_df.join(
                latest_patch_df, latest_patch_df.columns, "left_semi"
            )
        return unchanged_df.select(*schema.names).unionByName(
            patches_df.filter(~F.col(REMOVED)).select(*schema.names)
        )


class Release(Mapping[str, DataFrame]):
    """A snapshot of the warehouse's tables, unaffected by later releases."""

    def __init__(self, warehouse: "Warehouse", number: int, tables: dict[str, Table]):
        self.warehouse = warehouse
        self.number = number
        self.tables = tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders for external tools. Patches from merges are not included."""
        return [self.warehouse.path(folder) for folder in self._table(name).folders]

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise NotFound(f"table {name} has not been published")
        return self.tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name).read(self.warehouse)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)


class Warehouse:
    """A folder of published tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        number = self._newest_number()
        manifest = (
            json.loads(files.read_text(self.spark, self.release_path(number)))
            if number
            else {}
        )
        return Release(
            self, number, {name: Table(**entry) for name, entry in manifest.items()}
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current()[name]

    def draft(self, run_id: str | None = None) -> "Draft":
        """Start the next release. Drafts with the same `run_id` reuse each other's completed writes."""
        return Draft(self, run_id or uuid.uuid4().hex)

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return f"{self.root}/{relative_path}"

    def release_path(self, number: int) -> str:
        """Return the manifest path for a release number."""
        return self.path(f"_releases/{number:010d}.json")

    def _newest_number(self) -> int:
        # Release numbers are contiguous, so exponential search finds the latest without a directory listing.
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self.release_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Draft:
    """Staged changes that `publish` commits atomically. Write methods return the table with the changes applied."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.spark = warehouse.spark
        self.base = warehouse.current()
        self._warehouse = warehouse
        self._run_id = files.validate_folder_name(run_id)
        self._changed: dict[str, Table] = {}

    def write(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Replace the entire contents of a table."""
        return self._set(
            name, Table(format, df.schema.jsonValue(), [self._save(name, df, format)])
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Replace the entire contents of several tables, writing them concurrently."""
        write_tasks = {
            name: partial(self.write, name, df, format) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def append(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Append rows to a table without rewriting its existing files."""
        if name not in self.base:
            return self.write(name, df, format)
        table = self.base.tables[name]
        return self._set(
            name,
            replace(
                table, folders=[*table.folders, self._save(name, df, table.format)]
            ),
        )

    def merge(self, name: str, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace all rows for each key in `changes_df` by writing a patch. Keys must not be null."""
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, F.lit(False))
        if name not in self.base:
            return self.write(name, changes_df.filter(~F.col(REMOVED)).drop(REMOVED))
        table = self.base.tables[name]
        if table.patches and table.keys != list(keys):
            raise InvalidInput(
                f"table {name} is merged by {table.keys}, not by {list(keys)}"
            )
        patch = self._save(
            name,
            changes_df.withColumn(_PATCH_NUMBER, F.lit(len(table.patches))),
            "parquet",
            "patch-",
        )
        patch_keys_df = self.spark.read.schema(changes_df.select(*keys).schema).parquet(
            self._warehouse.path(patch)
        )
        key_count = table.patched_keys + patch_keys_df.distinct().count()
        patched_table = replace(
            table,
            keys=list(keys),
            patches=[*table.patches, patch],
            patched_keys=key_count,
        )
        if len(patched_table.patches) >= MAX_PATCHES:
            return self.write(name, patched_table.read(self._warehouse))
        return self._set(name, patched_table)

    def publish(self) -> Release:
        """Commit all staged changes atomically, preserving concurrent commits to other tables."""
        if not self._changed:
            return self.base
        while True:
            current = self._warehouse.current()
            if conflicts := [
                name
                for name in self._changed
                if current.tables.get(name) != self.base.tables.get(name)
            ]:
                raise PublishConflict(
                    f"another job has published {', '.join(conflicts)} in the meantime"
                )
            release = Release(
                self._warehouse, current.number + 1, {**current.tables, **self._changed}
            )
            manifest_json = json.dumps(
                {name: asdict(table) for name, table in sorted(release.tables.items())}
            )
            if files.create_text_file(
                self.spark, self._warehouse.release_path(release.number), manifest_json
            ):
                return release

    def _set(self, name: str, table: Table) -> DataFrame:
        self._changed[name] = table
        return table.read(self._warehouse)

    def _save(self, name: str, df: DataFrame, format: str, prefix: str = "") -> str:
        if name in self._changed:
            raise InvalidInput(f"table {name} is already part of this release")
        for attempt in itertools.count(1):
            folder = (
                f"{files.validate_folder_name(name)}/{prefix}{self._run_id}-{attempt}"
            )
            path = self._warehouse.path(folder)
            if not files.exists(self.spark, path):
                break
            if files.exists(self.spark, f"{path}/_SUCCESS"):
                return folder
        if format == "csv":
            csv_format.write_csv(df, path)
        else:
            df.write.format(format).save(path)
        return folder
