"""Dated, versioned Parquet snapshots.

Layout of a dated table::

    <root>/<layer>/<table>/run_date=<yyyy-mm-dd>/v=<version>/part-*.parquet

and of an undated (serving) table::

    <root>/<layer>/<table>/v=<version>/part-*.parquet

Every write goes to a new version folder; Spark's output committer writes a
``_SUCCESS`` marker when the job commits.  Readers take, per run date, the
newest version that has the marker.  So:

* a rerun for a date replaces that date only, even with zero rows;
* a write that stops midway leaves no visible trace: its folder has no
  marker and the previous version stays current;
* readers never see a mix of old and new rows.

Versions sort by UTC time of writing.  Replaced versions stay until
``remove_superseded`` deletes them, so readers of an old version are not cut off.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


class SnapshotNotFound(LookupError):
    """Raised when a table has no committed snapshot for a run date."""


def version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class SnapshotStore:
    """Versioned table storage under one root folder."""

    spark: SparkSession
    root: str
    #: Version folders whose write by this object has ended, well or not.
    ended: set[str] = field(default_factory=set)

    # -- file system helpers (Hadoop FileSystem, so any cluster store works)
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def subdirs(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        fs = self._fs(path)
        return sorted(
            st.getPath().getName()
            for st in fs.listStatus(self._path(path))
            if st.isDirectory()
        )

    # -- layout
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def date_path(self, layer: str, table: str, run_date: dt.date) -> str:
        return f"{self.table_path(layer, table)}/run_date={run_date.isoformat()}"

    def committed_versions(self, folder: str) -> list[str]:
        return [
            v for v in self.subdirs(folder)
            if v.startswith("v=") and self._exists(f"{folder}/{v}/{SUCCESS}")
        ]

    def _uncommitted(self, folder: str) -> list[str]:
        return [
            v for v in self.subdirs(folder)
            if v.startswith("v=") and not self._exists(f"{folder}/{v}/{SUCCESS}")
        ]

    # -- dated tables
    def write(self, df: DataFrame, layer: str, table: str, run_date: dt.date) -> str:
        """Store ``df`` as the snapshot of ``run_date``; returns its folder."""
        return self._write(df, f"{self.date_path(layer, table, run_date)}/{version_name()}")

    def write_json(self, df: DataFrame, layer: str, table: str, run_date: dt.date, **options) -> str:
        """:meth:`write` as JSON lines, with the options of Spark's JSON writer."""
        return self._write(df, f"{self.date_path(layer, table, run_date)}/{version_name()}", "json", **options)

    def _write(self, df: DataFrame, out: str, file_format: str = "parquet", **options) -> str:
        try:
            df.write.mode("errorifexists").format(file_format).options(**options).save(out)
        finally:
            self.ended.add(out)
        return out

    # -- retention
    def remove_superseded(self, folder: str, keep: int = 1) -> list[str]:
        """Delete the versions in ``folder`` that newer ones replaced; returns their folders.

        The ``keep`` newest committed versions stay.  Leftovers of writes that
        never committed go too.  Only versions that this object wrote are deleted.
        The marker goes first, so a deletion that stops midway leaves no version
        that looks whole.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        kept = set(self.committed_versions(folder)[-keep:])
        stale = [f"{folder}/{v}" for v in self.subdirs(folder) if v not in kept and f"{folder}/{v}" in self.ended]
        for path in stale:
            fs = self._fs(path)
            fs.delete(self._path(f"{path}/{SUCCESS}"), False)
            fs.delete(self._path(path), True)
        return stale

    def current_version(self, layer: str, table: str, run_date: dt.date) -> str | None:
        folder = self.date_path(layer, table, run_date)
        committed = self.committed_versions(folder)
        return f"{folder}/{committed[-1]}" if committed else None

    def incomplete_versions(self, layer: str, table: str, run_date: dt.date) -> list[str]:
        """Version folders of a date that never committed (interrupted writes)."""
        folder = self.date_path(layer, table, run_date)
        newest = self.committed_versions(folder)
        newest_name = newest[-1] if newest else ""
        return [f"{folder}/{v}" for v in self._uncommitted(folder) if v > newest_name]

    def has(self, layer: str, table: str, run_date: dt.date) -> bool:
        return self.current_version(layer, table, run_date) is not None

    def read(
        self, layer: str, table: str, run_date: dt.date, schema: T.StructType | None = None
    ) -> DataFrame:
        """Exactly the rows stored for ``run_date``; an error if never written."""
        path = self.current_version(layer, table, run_date)
        if path is None:
            raise SnapshotNotFound(
                f"no snapshot of {layer} table {table!r} for run date {run_date.isoformat()}"
            )
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def run_dates(self, layer: str, table: str) -> list[dt.date]:
        """Run dates with a committed snapshot, oldest first."""
        base = self.table_path(layer, table)
        out = []
        for d in self.subdirs(base):
            if d.startswith("run_date=") and self.committed_versions(f"{base}/{d}"):
                out.append(dt.date.fromisoformat(d.split("=", 1)[1]))
        return out

    def read_all(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Every date's current snapshot, with ``run_date`` added first.

        One scan over the current version of every date; the date of a row
        comes from the folder of the file it was read from.
        """
        paths = [self.current_version(layer, table, d) for d in self.run_dates(layer, table)]
        if not paths:
            raise SnapshotNotFound(f"no snapshots of {layer} table {table!r}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        folder_date = F.regexp_extract(F.col("_metadata.file_path"), r"run_date=(\d{4}-\d{2}-\d{2})", 1)
        return df.select(F.to_date(folder_date).alias("run_date"), *df.columns)

    # -- undated tables (serving tables)
    def write_version(self, df: DataFrame, layer: str, table: str, label: str = "") -> str:
        """Store ``df`` as the table's new version; ``label`` ends the version's name."""
        return self._write(df, f"{self.table_path(layer, table)}/{version_name()}{label}")

    def current_table_version(self, layer: str, table: str) -> str | None:
        folder = self.table_path(layer, table)
        committed = self.committed_versions(folder)
        return f"{folder}/{committed[-1]}" if committed else None

    def read_current(
        self, layer: str, table: str, schema: T.StructType | None = None
    ) -> DataFrame | None:
        path = self.current_table_version(layer, table)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
