"""A set of tables under one root folder, with atomic multi-table commits.

Spark writes every change to a new subfolder, ``<root>/<table>/<version>-<random>``. A small
numbered manifest in ``<root>/_commits`` then lists the subfolders that make up each table. Readers
use the latest manifest, so they never see changes from a job that fails before ``commit``.
Files are never overwritten or deleted. Each root supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hearthlog.sources.buckets import BucketSpec
from hearthlog.sources.filesystem import Folder

# Tiered compaction: merge this many appended parts into one, then this many merged parts, and so
# on. This keeps the part count low and rewrites each row only a logarithmic number of times.
PARTS_PER_COMPACTION = 8


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with shared read/write ``options`` and additional ``read_options``."""

    name: str
    options: Mapping[str, Any] = field(default_factory=dict)
    read_options: Mapping[str, Any] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
CSV_WITH_HEADER = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    # Preserve quoted empty strings, which default to null. Unquoted empty fields are still null.
    read_options={"nullValue": "\0"},
)


@dataclass
class _Table:
    schema: dict
    parts: list[str] = field(default_factory=list)
    appends: int = 0
    buckets: tuple[str, int] | None = None


class TableSet:
    """The latest committed tables under ``root``, plus the changes made through this instance.

    Attributes:
        version: The latest commit version, or 0 if there are no commits.
        properties: Small JSON values that are committed together with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self._format = file_format
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self.version = self._last_version()
        manifest_json = (
            self._folder.read_text(_commit_file_path(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables = {
            name: _Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the folders that hold a table's data files."""
        return [self._resolve(part) for part in self._table(name).parts]

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or ``None`` if it is not bucketed."""
        spec = self._table(name).buckets
        return BucketSpec(*spec) if spec else None

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later changes do not affect the returned DataFrame."""
        table = self._table(name)
        if buckets := self.buckets(name):
            (path,) = self.paths(name)
            return buckets.read(self.spark, path, StructType.fromJson(table.schema))
        return self._load(table.parts, table.schema)

    def declare(
        self, name: str, schema: StructType, initial_path: str | None = None
    ) -> None:
        """Create a table if it does not exist, empty or referencing existing files in place."""
        if name not in self._tables:
            parts = [Folder(self.spark, initial_path).uri] if initial_path else []
            self._tables[name] = _Table(schema.jsonValue(), parts)

    def replace(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the written rows."""
        parts = [self._write(name, df, buckets)]
        self._tables[name] = _Table(df.schema.jsonValue(), parts, buckets=buckets)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``df`` to an unbucketed table and return the written rows.

        ``fold`` reduces the rows of several parts during compaction, for example by summing their
        counts. It must not change the meaning of the data for the table's readers.
        """
        self.declare(name, df.schema)
        table = self._tables[name]
        new_part = self._write(name, df)
        table.parts.append(new_part)
        table.appends += 1
        compaction_interval = PARTS_PER_COMPACTION
        while table.appends % compaction_interval == 0:
            recent_rows = self._load(table.parts[-PARTS_PER_COMPACTION:], table.schema)
            table.parts[-PARTS_PER_COMPACTION:] = [
                self._write(name, fold(recent_rows) if fold else recent_rows)
            ]
            compaction_interval *= PARTS_PER_COMPACTION
        return self._load([new_part], table.schema)

    def forget(self, name: str) -> None:
        """Drop a table from the set if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def commit(self) -> None:
        """Publish all changes atomically. Fails if another job has committed concurrently."""
        version = self.version + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": version, "properties": self.properties, "tables": tables}
        self._folder.create_text(_commit_file_path(version), json.dumps(manifest))
        self.version = version

    def unused_folders(self) -> list[str]:
        """List subfolders orphaned by earlier versions and failed jobs, for retention cleanup."""
        referenced_paths = {path for name in self._tables for path in self.paths(name)}
        part_paths = self._folder.matching(f"*/{'[0-9]' * 8}-{'[0-9a-f]' * 12}")
        return [path for path in part_paths if path not in referenced_paths]

    def _last_version(self) -> int:
        """Find the latest of the consecutive versions by exponential search, avoiding a listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise LookupError(f"{self.root} holds no table {name}")
        return self._tables[name]

    def _resolve(self, part: str) -> str:
        return part if urlparse(part).scheme else f"{self.root}/{part}"

    def _write(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> str:
        part = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        if buckets:
            buckets.write(df, self._resolve(part))
        else:
            df.write.save(
                self._resolve(part), format=self._format.name, **self._format.options
            )
        return part

    def _load(self, parts: list[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not parts:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        paths = [self._resolve(part) for part in parts]
        reader = self.spark.read.options(
            **self._format.options, **self._format.read_options
        )
        return reader.load(paths, self._format.name, schema)


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"
