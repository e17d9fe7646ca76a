"""Versioned parquet tables for the mutable state of the enrichment jobs.

Parquet has no UPDATE or MERGE, and overwriting a path that the same plan reads destroys the
input before the write finishes. Every mutable table is therefore a folder of versions:

    <root>/<table>/v000001-<token>/part-*.parquet, _SUCCESS
    <root>/<table>/c000002-<token>/part-*.parquet, _SUCCESS   (changed rows only)
    <root>/<table>/appends/<batch>-<token>/...          (append-only tables)
    <root>/<table>/whole/000001-<batch>-<token>/...     (rewritten; later appends go to appends000001)

A version counts only once Spark's committer has written ``_SUCCESS``, so a job that dies while
writing leaves the previous version readable; the next attempt writes a new folder and nothing is
ever deleted. Readers take the committed version with the highest number, or the base dataset the
table started from. A single writer per table is assumed.

Listing goes through the Hadoop FileSystem API so that the same code works on HDFS, object stores
and local disks.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.sources.registry import check_schema

_VERSION = re.compile(r"^([vc])(\d{6})-(?:([A-Za-z0-9_.]+)-)?[0-9a-f]+$")

#: Versions that hold only changed rows before the next one holds the whole table again.
CHANGES_BETWEEN_WHOLE_VERSIONS = 24


@functools.cache
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="placekit-state-")


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's ``spark.checkpoint.dir``, else the folder
    set on the context.

    A cluster has no default, because a folder on one machine's disk is invisible to the others.
    Where driver and executors are one local process, an unset folder is replaced by a new
    temporary one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.getCheckpointDir():
        # The context keeps a folder of its own below the one that was set.
        root = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        root = _own_folder()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder that all "
            "executors share: state tables and lineage cuts are written there"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of ``job``."""
    return f"{state_root(spark)}/placekit-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage: a reliable checkpoint when the session has a
    checkpoint folder, otherwise a parquet table written to ``folder`` on shared storage."""
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]


@dataclass(frozen=True)
class _Version:
    number: int
    path: str
    tag: str | None
    whole: bool
    committed: bool


def _changed_rows(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("_removed", T.BooleanType()), T.StructField("_version", T.IntegerType())])


@dataclass
class VersionedTable:
    """One mutable table: a base dataset plus committed versions under ``folder``."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    base: str | None = None

    def _fs(self) -> _FS:
        return _FS(self.spark, self.folder)

    def _versions(self) -> list[_Version]:
        fs = self._fs()
        out = []
        for name in fs.children(self.folder):
            m = _VERSION.match(name)
            if m:
                full = f"{self.folder}/{name}"
                out.append(_Version(int(m.group(2)), full, m.group(3), m.group(1) == "v", fs.exists(f"{full}/_SUCCESS")))
        return sorted(out, key=lambda v: (v.number, v.path))

    def committed_tags(self) -> set[str]:
        """Tags of the committed versions (a writer tags a version with its cycle id)."""
        return {v.tag for v in self._versions() if v.committed and v.tag}

    def version_count(self) -> int:
        return sum(1 for v in self._versions() if v.committed)

    def _current(self, exclude_tag: str | None = None) -> tuple[str | None, list[str]]:
        """The newest whole version (or the base) and the versions of changed rows after it."""
        whole, changed = self.base, []
        for v in self._versions():
            if v.committed and (exclude_tag is None or v.tag != exclude_tag):
                if v.whole:
                    whole, changed = v.path, []
                else:
                    changed.append(v.path)
        return whole, changed

    def read(self, exclude_tag: str | None = None) -> DataFrame:
        """The newest committed version, the base dataset, or an empty table.

        ``exclude_tag`` ignores versions with that tag: the table as it was before a writer
        with that tag ran.
        """
        path, changed = self._current(exclude_tag)
        if path is None:
            table = self.spark.createDataFrame([], self.schema)
        else:
            check_schema(self.spark.read.parquet(path).schema, self.schema, path)
            table = self.spark.read.schema(self.schema).parquet(path)
        if not changed:
            return table
        key = self.schema.names[0]
        rows = self.spark.read.schema(_changed_rows(self.schema)).parquet(*changed).where(F.col(key).isNotNull())
        if len(changed) == 1:
            standing = rows.where(~F.col("_removed")).select(*self.schema.names)
            return table.join(rows.select(key), key, "left_anti").unionByName(standing)
        newest = rows.groupBy(key).agg(F.max("_version").alias("_version"))
        rows = rows.join(newest, [key, "_version"], "left_semi").where(~F.col("_removed"))
        return table.join(newest, key, "left_anti").unionByName(rows.select(*self.schema.names))

    def read_changes(self, tag: str) -> DataFrame:
        """The rows that the newest version, which has this tag, added or changed."""
        version = [v for v in self._versions() if v.committed and v.tag == tag][-1]
        if version.whole:
            return self.read().exceptAll(self.read(exclude_tag=tag))
        rows = self.spark.read.schema(_changed_rows(self.schema)).parquet(version.path)
        return rows.where(~F.col("_removed")).select(*self.schema.names)

    def write_changes(self, changed: DataFrame, tag: str, removed: DataFrame | None = None) -> str:
        """Write a version that stores only what differs from the current one.

        ``changed`` holds all rows, new ones included, of the keys (first column) it names;
        ``removed`` holds the keys to drop. After some such versions the next one is whole again,
        so that reads stay cheap and the rewriting is shared by many writes.
        """
        check_schema(changed.schema, self.schema, self.folder)
        key = self.schema.names[0]
        _, pending = self._current()
        if len(pending) >= CHANGES_BETWEEN_WHOLE_VERSIONS:
            table = self.read().join(changed.select(key), key, "left_anti")
            if removed is not None:
                table = table.join(removed.select(key), key, "left_anti")
            return self.write(table.unionByName(changed), tag)
        rows = changed.withColumn("_removed", F.lit(False))
        if removed is not None:
            rows = rows.unionByName(removed.select(key).withColumn("_removed", F.lit(True)), allowMissingColumns=True)
        number, path = self._next("c", tag)
        rows.withColumn("_version", F.lit(number)).write.option("compression", "zstd").mode("errorifexists").parquet(path)
        return path

    def _next(self, kind: str, tag: str | None) -> tuple[int, str]:
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_.]+", tag):
            raise ValueError(f"tag must be alphanumeric: {tag!r}")
        versions = self._versions()
        number = (versions[-1].number + 1) if versions else 1
        middle = f"{tag}-" if tag else ""
        return number, f"{self.folder}/{kind}{number:06d}-{middle}{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the next version and return its folder.

        ``partition_by`` names the last columns, by which the files are divided into folders.

        ``df`` may read the current version: the new folder is distinct from every input.
        ``tag`` (letters, digits, ``_`` and ``.``) marks the version, e.g. with a cycle id.
        """
        check_schema(df.schema, self.schema, self.folder)
        _, path = self._next("v", tag)
        df.write.option("compression", "zstd").mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path


@dataclass
class AppendOnlyTable:
    """A table that grows by appended batches: a base dataset plus the committed ones.

    Each batch has a caller-chosen id. A batch id that is already committed is not written
    again, which makes replaying a batch a no-op. Once in a while a batch may rewrite the table as a
    whole; what was appended before then no longer counts, and later batches are added to it.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    base: str | None = None

    def _committed(self, root: str) -> list[tuple[str, str]]:
        fs = _FS(self.spark, self.folder)
        names = sorted(fs.children(f"{self.folder}/{root}"))
        return [(n.rsplit("-", 1)[0], f"{self.folder}/{root}/{n}") for n in names if fs.exists(f"{self.folder}/{root}/{n}/_SUCCESS")]

    def _wholes(self) -> list[tuple[str, str, str]]:
        """(number, batch, folder) of the times that the table was rewritten."""
        return [(*name.split("-", 1), path) for name, path in self._committed("whole")]

    def _appended(self) -> dict[str, list[tuple[str, str]]]:
        """Appended batches by the number of the whole version that they extend; '' for the base."""
        return {n: self._committed(f"appends{n}") for n in ("", *(n for n, _, _ in self._wholes()))}

    def committed_batches(self) -> list[str]:
        return sorted([b for batches in self._appended().values() for b, _ in batches] + [b for _, b, _ in self._wholes()])

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """The table with every committed batch (except ``exclude_batch``: the table as it
        was before that batch was appended)."""
        number, base = "", self.base
        for n, batch, path in self._wholes():
            if batch != exclude_batch:
                number, base = n, path
        paths = ([base] if base else []) + [p for b, p in self._committed(f"appends{number}") if b != exclude_batch]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        check_schema(self.spark.read.parquet(paths[0]).schema, self.schema, paths[0])
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_batch(self, batch_id: str) -> DataFrame:
        """The rows of one committed batch."""
        paths = [p for batches in self._appended().values() for b, p in batches if b == batch_id]
        if not paths:
            raise KeyError(f"no committed batch {batch_id!r} in {self.folder}")
        return self.spark.read.schema(self.schema).parquet(paths[-1])

    def append(self, df: DataFrame, batch_id: str) -> str | None:
        """Append ``df`` as batch ``batch_id``; returns its folder, or None if already there."""
        return self._write(df, batch_id, f"appends{max((n for n, _, _ in self._wholes()), default='')}/")

    def replace(self, df: DataFrame, batch_id: str) -> str | None:
        """Make ``df``, which may read the table, all that the table holds, unless the batch is committed."""
        return self._write(df, batch_id, f"whole/{len(self._wholes()) + 1:06d}-")

    def _write(self, df: DataFrame, batch_id: str, place: str) -> str | None:
        if not re.fullmatch(r"[A-Za-z0-9_.]+", batch_id):
            raise ValueError(f"batch id must be alphanumeric: {batch_id!r}")
        if batch_id in self.committed_batches():
            return None
        check_schema(df.schema, self.schema, self.folder)
        path = f"{self.folder}/{place}{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").mode("errorifexists").parquet(path)
        return path
