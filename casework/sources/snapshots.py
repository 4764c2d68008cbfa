"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so data is never overwritten. A job writes new folders that are
not yet visible to readers, then publishes one small manifest listing the folders that make up each
table. A job that fails before publishing leaves the previous snapshot intact::

    STORE/_snapshots/0000000007.json
    STORE/<table>/<part>/*.parquet

A store supports one writer at a time and any number of concurrent readers.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators.grouping import get_latest_rows
from casework.session import run_concurrently
from casework.sources.files import Folder
from casework.sources.layout import sort_for_lookup
from casework.sources.scratch import get_checkpoint_folder

logger = logging.getLogger(__name__)

# Boolean column that marks a row passed to ``Snapshot.upsert`` as a delete of its key.
TOMBSTONE_COLUMN = "_removed"

# A table that accumulates this many appended parts, or patches, is compacted into one part.
_MAX_FOLDERS = 64

# A part name consists of the version it was written for and a random id.
_PART_NAME_PATTERN = re.compile(r"\d+-[0-9a-f]{32}")


@dataclass(frozen=True)
class Table:
    """A table's data folders: base ``parts``, and ``patches`` that override rows by ``key``."""

    schema: str
    parts: Sequence[str]
    patches: Sequence[str] = ()
    key: Sequence[str] = ()

    def followed_by(self, other: Self) -> Self:
        """Return a copy of this manifest with the parts of ``other`` appended."""
        return replace(self, parts=[*self.parts, *other.parts])


@dataclass(frozen=True)
class Snapshot:
    """A store's tables at one version, and the progress markers (``marks``) that jobs resume from.

    Write methods return a modified copy, which is not visible to readers until it is published.
    """

    spark: SparkSession
    store: str
    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, store: str | None, version: int | None = None
    ) -> Self:
        """Open a store's latest snapshot, or the given ``version``. Version 0 is the empty store.

        If ``store`` is None, start a new store in the cluster's checkpoint folder.
        """
        if store is None:
            return cls(spark, _new_store_path(spark))
        manifest_folder = Folder(spark, f"{store}/_snapshots")
        if version is None:
            stems = (name.removesuffix(".json") for name in manifest_folder.names())
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version == 0:
            return cls(spark, store)
        manifest = json.loads(manifest_folder.read_text(_manifest_name(version)))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return cls(spark, store, version, tables, manifest["marks"])

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table, applying any patches."""
        if name not in self:
            raise ValueError(
                f"version {self.version} of {self.store} has no table {name!r}"
            )
        table = self.tables[name]
        base_df = self._scan(table.schema, table.parts)
        if not table.patches:
            return base_df
        patches_df = self._scan(
            f"{table.schema}, {TOMBSTONE_COLUMN} boolean, _patch int", table.patches
        )
        upserted_df = get_latest_rows(patches_df, table.key, ["_patch"]).filter(
            ~F.col(TOMBSTONE_COLUMN)
        )
        unchanged_df = base_df.join(patches_df, list(table.key), "left_anti")
        return upserted_df.select(*base_df.columns).unionByName(unchanged_df)

    def read_appended(self, name: str) -> DataFrame:
        """Read only the rows from the most recent append to a table."""
        return self._scan(self.tables[name].schema, self.tables[name].parts[-1:])

    def write(self, name: str, df: DataFrame) -> Table:
        """Write ``df`` to a new folder under table ``name`` without adding it to the snapshot."""
        part = self._new_part(name)
        sort_for_lookup(name, df).write.parquet(f"{self.store}/{part}")
        return Table(_schema_to_ddl(df), [part])

    def write_divided(self, name: str, df: DataFrame, label: str) -> dict[str, Table]:
        """Like ``write``, but partitioned by the extra column ``label``, in a single pass."""
        root = self._new_part(name)
        schema = _schema_to_ddl(df.drop(label))
        df.write.partitionBy(label).parquet(f"{self.store}/{root}")
        return {
            folder.removeprefix(f"{label}="): Table(schema, [f"{root}/{folder}"])
            for folder in sorted(Folder(self.spark, f"{self.store}/{root}").names())
            if folder.startswith(f"{label}=")
        }

    def rows_of(self, manifest: Table) -> DataFrame:
        """Read the rows of a manifest returned by ``write`` or ``write_divided``."""
        return self._scan(manifest.schema, manifest.parts)

    def with_tables(self, tables: Mapping[str, Table]) -> Self:
        return replace(self, tables={**self.tables, **tables})

    def with_mark(self, name: str, value: Any) -> Self:
        return replace(self, marks={**self.marks, name: value})

    def stage(
        self,
        rewrite: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> Self:
        """Stage table rewrites followed by appends. All writes run concurrently."""
        rewrite, append = dict(rewrite or {}), append or {}
        for name in (append.keys() & self.tables.keys()) - rewrite.keys():
            # Always compact patches before appending, so that they cannot override the new rows.
            if (
                self.tables[name].patches
                or len(self.tables[name].parts) >= _MAX_FOLDERS
            ):
                rewrite[name] = self.read(name)
        write_tasks = {
            (mode, name): partial(self.write, name, df)
            for mode, dfs in (("rewrite", rewrite), ("append", append))
            for name, df in dfs.items()
        }
        manifests = dict(run_concurrently(self.spark, write_tasks))

        tables = {
            **self.tables,
            **{name: manifests["rewrite", name] for name in rewrite},
        }
        for name in append:
            appended = manifests["append", name]
            tables[name] = (
                tables[name].followed_by(appended) if name in tables else appended
            )
        return self.with_tables(tables)

    def replace_partitions(
        self, name: str, df: DataFrame, label: str, partition_value: str | None = None
    ) -> Self:
        """Overwrite a table with ``df``, partitioned by the extra column ``label``.

        If ``partition_value`` is given, replace only that partition and keep the others.
        """
        partitions = self.write_divided(name, df, label)
        parts = [part for table in partitions.values() for part in table.parts]
        if partition_value is not None and name in self:
            parts += (
                part
                for part in self.tables[name].parts
                if not part.endswith(f"={partition_value}")
            )
        return self.with_tables({name: Table(_schema_to_ddl(df.drop(label)), parts)})

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> Self:
        """Insert, update or (via ``TOMBSTONE_COLUMN``) delete one row per non-null key.

        Only the changes are written, as a merge-on-read patch. Patches are periodically compacted
        into the table.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if name not in self:
            return self.stage(
                {name: changes.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)}
            )
        table = self.tables[name]
        patch = self.write(
            name, changes.withColumn("_patch", F.lit(len(table.patches)))
        )
        table = replace(table, patches=[*table.patches, *patch.parts], key=list(key))
        patched = self.with_tables({name: table})
        if len(table.patches) < _MAX_FOLDERS:
            return patched
        return patched.stage({name: patched.read(name)})

    def publish(self) -> Self:
        """Commit this snapshot as the store's latest version.

        Raises ``FileExistsError`` if another writer has published since this snapshot was opened.
        """
        published = replace(self, version=self.version + 1)
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        manifest_folder = Folder(self.spark, f"{self.store}/_snapshots")
        manifest_folder.create_text(_manifest_name(published.version), manifest)
        logger.info("published version %d of %s", published.version, self.store)
        return published

    def unused_folders(self) -> list[str]:
        """List the data folders used only by other versions or left behind by interrupted jobs.

        The library never deletes them. Make sure no job is running on the store before doing so.
        """
        referenced_parts = {
            tuple(part.split("/")[:2])
            for table in self.tables.values()
            for part in (*table.parts, *table.patches)
        }
        return sorted(
            f"{self.store}/{name}/{part}"
            for name in Folder(self.spark, self.store).names()
            for part in Folder(self.spark, f"{self.store}/{name}").names()
            if _PART_NAME_PATTERN.fullmatch(part)
            and (name, part) not in referenced_parts
        )

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.version + 1}-{uuid4().hex}"

    def _scan(self, schema: str, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.store}/{part}" for part in parts)
        )


def _new_store_path(spark: SparkSession) -> str:
    """Return a unique path for a new store in the cluster's checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/casework-stores/{uuid4().hex}"


def _schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
