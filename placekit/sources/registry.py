"""Reading the registry tables with their declared schemas.

A registry is a folder holding one parquet dataset per table (``<folder>/<table>.parquet``).
Tables are read lazily, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as pa_fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekit.sources.schemas import REGISTRY


#: Tables that the jobs themselves fill: before the first run there are none.
STARTS_EMPTY = ("postal_misses",)


#: Files whose footers one task reads when a whole dataset is checked.
FOOTERS_PER_TASK = 100

#: Where Spark keeps a file's schema in its footer.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry its declared columns and types."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Reject a table whose column names or types differ from the declaration.

    Nullability is not compared: parquet writers mark columns nullable at will.
    """
    if _describe(found) != _describe(declared):
        raise SchemaMismatch(
            f"{what}: expected columns {_describe(declared)}, found {_describe(found)}"
        )


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read a parquet dataset, failing unless its footer schema equals ``schema``.

    Only one footer is read to validate; the data is then scanned with the declared schema so
    that no per-file inference happens at scale. :func:`check_every_file` checks a new load.
    """
    found = spark.read.parquet(path).schema
    check_schema(found, schema, what)
    return spark.read.schema(schema).parquet(path)


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file with the columns that its footer declares, or with its own name where Arrow can't open it."""
    for batch in batches:
        found = []
        for file in batch.column(0).to_pylist():
            try:
                system, path = pa_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
                footer = pq.read_metadata(path, filesystem=system)
                columns = footer.schema.to_arrow_schema().remove_metadata().to_string()
                found.append(columns + str((footer.metadata or {}).get(SPARK_SCHEMA)))
            except (OSError, pa.ArrowException):
                found.append(file)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["file", "columns"])


def check_every_file(table: DataFrame, schema: T.StructType, what: str) -> None:
    """Reject a stored table in which any file's own columns or types differ from ``schema``.

    Merging the footers would hide a column that only some files lack. One job therefore sorts the
    files by what their footers declare, and Spark reads the schema of one file of each sort.
    """
    spark, files = table.sparkSession, table.inputFiles()
    if len(files) > 1:
        listed = spark.createDataFrame([(file,) for file in files], "file string")
        listed = listed.repartition(-(-len(files) // FOOTERS_PER_TASK))
        sorts = listed.mapInArrow(_footers, "file string, columns string").groupBy("columns").agg(F.min("file"))
        files = [file for _, file in sorts.collect()]
    for file in files:
        check_schema(spark.read.parquet(unquote(file)).schema, schema, f"{what} ({file})")


@dataclass
class Registry:
    """The tables of one registry folder, read on first use with their declared schemas.

    ``overrides`` replaces individual tables, e.g. by the newest version a cycle wrote.
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            try:
                self._cache[name] = read_declared(self.spark, self.path(name), REGISTRY[name], name)
            except AnalysisException as error:
                if name not in STARTS_EMPTY or error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._cache[name] = self.spark.createDataFrame([], REGISTRY[name])
        return self._cache[name]

    def check_files(self) -> None:
        """Fail if any file of any stored table has another schema than its table's."""
        for name in REGISTRY:
            check_every_file(self.table(name), REGISTRY[name], name)

    def with_tables(self, **tables: DataFrame) -> "Registry":
        """A registry that sees ``tables`` in place of the stored ones."""
        merged = dict(self.overrides)
        merged.update(tables)
        return Registry(self.spark, self.folder, merged, dict(self._cache))

    def __getattr__(self, name: str) -> DataFrame:
        if name in REGISTRY:
            return self.table(name)
        raise AttributeError(name)


def load_registry(spark: SparkSession, folder: str) -> Registry:
    return Registry(spark, folder)


def register_views(reg: Registry, names: tuple[str, ...] | None = None) -> None:
    """Register the registry tables as temporary views under their own names."""
    for name in names or tuple(REGISTRY):
        reg.table(name).createOrReplaceTempView(name)


def parameterized_query(reg: Registry, sql: str, *params) -> DataFrame:
    """Run SQL over the registry's tables with positional ``?`` parameters bound by Spark.

    Values are passed as query parameters, never spliced into the text, so a street name with
    quotes cannot change the statement.
    """
    register_views(reg)
    return reg.spark.sql(sql, args=list(params))
