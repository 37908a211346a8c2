"""Where the warehouse's tables live, and how a run's writes become visible.

A table consists of parts: one per value of a column (a day, a batch) or one per
hash bucket of a key, so that a load rewrites only the parts it touches. Each
write goes to a folder of its own, and a commit says which folders make up which
part. Readers follow the commits, so

* a run that writes several tables inside ``transaction`` shows all of them at
  once, or none if it stops;
* what was read before a commit stays readable after it.

Folders that a later commit replaces are removed one commit further on, but only
those that this session wrote. All folders lie under one root, on shared storage
where there is a cluster.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkstone.session import checkpoint_root, configure

COMMITS = "_commits"
COMMIT_SCHEMA = (
    "number long, table_name string, part string, folders array<string>, "
    "columns string, buckets int, row_estimate long, top long"
)
# Ids look random, and Spark's default, Snappy, cannot shorten such text.
COMPRESSION = "zstd"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """``parts`` maps each part to its folders, ``rows`` is about how many rows
    there are, and ``top`` the largest value of the numbering column, if any."""

    columns: StructType
    parts: dict[str, tuple[str, ...]]
    buckets: int = 1
    rows: int = 0
    top: int = 0

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        return [f for p in (self.parts if parts is None else parts) for f in self.parts.get(NULL_PART if p is None else str(p), ())]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = 1_000_000):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        checkpoint_root(spark)
        self._number, self._tables = self._committed()
        self._staged: dict[str, Table] | None = None
        self._made: set[str] = set()
        self._replaced: list[str] = []

    # ------------------------------------------------------------ commits
    def _committed(self) -> tuple[int, dict[str, Table]]:
        """The latest commit of each part, a few small rows per part."""
        path, files = self._path(f"{self.root}/{COMMITS}")
        if not files.exists(path):
            return 0, {}
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/{COMMITS}")
        newest = log.groupBy("table_name", "part").agg(F.max_by(F.struct(*log.columns), "number").alias("c"))
        number, tables = 0, {}
        for row in sorted((r.c for r in newest.collect()), key=lambda c: c.number):
            number = row.number
            parts = tables[row.table_name].parts if row.table_name in tables else {}
            if row.part is not None and row.folders:
                parts[row.part] = tuple(row.folders)
            columns = StructType.fromJson(json.loads(row.columns))
            tables[row.table_name] = Table(columns, parts, row.buckets, row.row_estimate, row.top)
        return number, tables

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Show all writes inside at once when the block ends. If it fails, none is
        ever seen. Within the block, reads see them."""
        if self._staged is not None:  # part of an outer one
            yield
            return
        self._staged = {}
        try:
            yield
            self._commit(self._staged)
        finally:
            self._staged = None

    def _commit(self, changed: dict[str, Table]) -> None:
        rows = []
        for name, new in changed.items():
            old = self._tables[name].parts if name in self._tables else {}
            touched = [p for p in {**old, **new.parts} if old.get(p) != new.parts.get(p)]
            for part in touched or [None]:
                folders = new.parts.get(part, ())
                rows.append((self._number + 1, name, part, list(folders), new.columns.json(), new.buckets, new.rows, new.top))
        if not rows:
            return
        # One file, which appears whole or not at all.
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        self._number += 1
        self._tables.update(changed)
        self._remove(self._replaced)
        self._replaced = sorted(self._made.difference(*(t.folders() for t in self._tables.values())))

    def _path(self, folder: str):
        """A folder as the file system that holds it knows it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _remove(self, folders: list[str]) -> None:
        """Delete folders that this session wrote and no table uses any more."""
        for folder in folders:
            path, files = self._path(folder)
            files.delete(path, True)
            self._made.discard(folder)

    def _set(self, name: str, table: Table) -> None:
        if self._staged is None:
            self._commit({name: table})
        else:
            self._staged[name] = table

    # ------------------------------------------------------------ reads
    def table(self, name: str) -> Table | None:
        return (self._staged or {}).get(name) or self._tables.get(name)

    def has(self, name: str) -> bool:
        return self.table(name) is not None

    def read(self, name: str, parts: Iterable[object] | None = None) -> DataFrame:
        """The table's current rows, or those of some of its parts."""
        table = self.table(name)
        if table is None:
            raise KeyError(f"the warehouse has no table {name}")
        folders = table.folders(parts)
        if not folders:
            return self._no_rows(table.columns)
        return self.spark.read.schema(table.columns).parquet(*folders)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return self.read(name) if self.has(name) else self._no_rows(schema)

    def _no_rows(self, columns: StructType) -> DataFrame:
        # The condition tells the optimizer, which then leaves out joins with the table.
        return self.spark.createDataFrame([], columns).where(F.lit(False))

    def top(self, name: str) -> int:
        """The largest number handed out in the table, 0 before the first."""
        table = self.table(name)
        return table.top if table else 0

    # ------------------------------------------------------------ writes
    def _write(self, name: str, df: DataFrame, by: Column | None, number: str | None = None, gathered: bool = False) -> tuple[dict[str, str], int, int]:
        """Write rows to a new folder, split by ``by``. Returns the folder of each
        part, the number of rows and the largest ``number``; counting while writing
        saves a pass. ``gathered`` says that rows of a part lie in few files already,
        which saves a shuffle."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex[:16]}"
        seen = Observation()
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(F.col(number) if number else F.lit(None).cast("long")).alias("top"))
        if by is None:
            df.write.parquet(folder, compression=COMPRESSION)
            parts = {"": folder}
        else:
            split = df.withColumn("_part", by.cast("string"))
            if not gathered:  # Rows of a part come together, but a large part is split over tasks.
                split = split.hint("rebalance", F.col("_part"))
            split.write.partitionBy("_part").parquet(folder, compression=COMPRESSION)
            files = self.spark.read.schema(df.schema).parquet(folder).inputFiles()
            # A file's address escapes the folder's name, which escapes the part's.
            names = {unquote(f.rsplit("/", 2)[1]) for f in files}
            parts = {unquote(n.removeprefix("_part=")): f"{folder}/{n}" for n in names}
        self._made.update(parts.values())
        try:
            found = seen.get
        except Py4JJavaError:  # Spark found the rows to be none before counting them
            found = {}
        return parts, found.get("rows") or 0, found.get("top") or 0

    def replace(self, name: str, df: DataFrame, number: str | None = None, by: str | None = None) -> DataFrame:
        """Write ``df`` as the whole table, in one part or split by a column."""
        parts, rows, top = self._write(name, df, F.col(by) if by else None, number)
        self._set(name, Table(df.schema, {p: (f,) for p, f in parts.items()}, 1, rows, top))
        return self.read(name)

    def create(self, name: str, columns: StructType) -> None:
        """Make an empty table unless there is one."""
        if not self.has(name):
            self._set(name, Table(columns, {}))

    def point(self, name: str, source: str, part: str) -> None:
        """Let the table consist of one part of another, without a copy."""
        table = self.table(source)
        self._set(name, replace(table, parts={"": table.parts[part]}))

    def put(self, name: str, part: str, df: DataFrame, number: str | None = None) -> int:
        """Write ``df`` as one part, and return its number of rows."""
        old = self.table(name) or Table(df.schema, {})
        parts, rows, top = self._write(name, df, None, number)
        self._set(name, replace(old, parts={**old.parts, part: (parts[""],)}, rows=old.rows + rows, top=max(old.top, top)))
        return rows

    def overwrite_partitions(self, name: str, df: DataFrame, by: str, number: str | None = None, gathered: bool = False) -> None:
        """Replace only the parts that ``df`` holds rows for."""
        old = self.table(name) or Table(df.schema, {})
        parts, rows, top = self._write(name, df, F.col(by), number, gathered)
        self._set(name, replace(old, parts={**old.parts, **{p: (f,) for p, f in parts.items()}}, rows=old.rows + rows, top=max(old.top, top)))

    def append(self, name: str, df: DataFrame, by: str | None = None, most: int = 24, gathered: bool = False) -> None:
        """Add rows to the parts they belong to. A part that has gathered ``most``
        folders is first written as one."""
        old = self.table(name) or Table(df.schema, {})
        df = df.select(*old.columns.names)
        parts, rows, _ = self._write(name, df, F.col(by) if by else None, None, gathered)
        grown = {**old.parts}
        for part, folder in parts.items() if rows else ():
            before = old.parts.get(part, ())
            if len(before) >= most:
                before = (self._write(name, self.spark.read.schema(old.columns).parquet(*before), None)[0][""],)
            grown[part] = (*before, folder)
        self._set(name, replace(old, parts=grown, rows=old.rows + rows))

    def insert_new(self, name: str, rows: DataFrame, key: str, by: str, return_rows: bool = True) -> DataFrame | None:
        """Append the rows whose ``key`` the table does not hold yet; the first write
        of a key wins. ``return_rows`` gives back what was added."""
        if self.has(name):
            rows = rows.join(self.read(name).select(key), key, "left_anti")
        if return_rows:
            rows = rows.checkpoint(eager=True)
        self.append(name, rows, by)
        return rows if return_rows else None

    def merge(self, name: str, keys: DataFrame, key: str, change: Callable[[DataFrame], DataFrame], number: str | None = None) -> None:
        """Rewrite the hash buckets of a keyed table that hold any of ``keys``:
        ``change`` turns their current rows into the new ones. The number of buckets
        grows with the table, so an increment rewrites about the same whatever the
        table's size."""
        table = self.table(name)
        wanted = max(1, 1 << max(0, table.rows // self.rows_per_bucket).bit_length())
        if table.rows > self.rows_per_bucket and wanted > table.buckets:
            parts, rows, _ = self._write(name, self.read(name), _bucket(key, wanted))
            table = replace(table, parts={p: (f,) for p, f in parts.items()}, buckets=wanted, rows=rows)
            self._set(name, table)
        if table.buckets == 1:
            touched, bucket = list(table.parts), None
        else:
            bucket = _bucket(key, table.buckets)
            touched = [str(r[0]) for r in keys.select(bucket).distinct().collect()]
        new = change(self.read(name, touched)).select(*table.columns.names)
        parts, rows, top = self._write(name, new, bucket, number)
        kept = {p: f for p, f in table.parts.items() if p not in touched}
        estimate = int(table.rows * len(kept) / table.buckets) + rows
        self._set(name, replace(table, parts={**kept, **{p: (f,) for p, f in parts.items()}}, rows=estimate, top=max(table.top, top)))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))




def scratch_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """A new warehouse under the session's checkpoint root."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}")
