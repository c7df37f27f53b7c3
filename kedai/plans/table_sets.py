"""Tables that change together: one commit names the files of all of them.

Every write goes to a folder of its own. A commit then says which folders make up
each table, and readers follow the newest commit. So a refresh that is half done,
stopped or retried shows nobody a mixture of old and new tables, and writers never
overwrite what others read. A commit also holds the landing batches that its tables
include: data and progress can't come apart.

Rows are removed by listing their keys in a small file, which readers leave out, so a
correction writes the corrected rows only. ``compact`` merges small files and removals.

A commit is a small JSON file whose name is its version. The file system must refuse to
rename a file to a name that exists, as HDFS and local disks do; on a store
that can't, let one job write at a time. The list of applied batches grows with
time (one entry per landing batch and table), not with the number of rows.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.session import limit_listing_tasks

# Surrogate keys are hexadecimal text, which zstd halves and Spark's default codec leaves as it is.
COMPRESSION = "zstd"

_one_rename_at_a_time = threading.Lock()


@dataclass(frozen=True)
class Removal:
    """A folder of keys; rows that equal one of them in all ``columns`` (null equals null) are gone."""

    columns: tuple[str, ...]
    folder: str


@dataclass(frozen=True)
class Part:
    """A folder of rows, less the removed ones."""

    folder: str
    removed: tuple[Removal, ...] = ()


@dataclass(frozen=True)
class Commit:
    """The parts of every table, and per source the landing batches included, each with a number kept for it."""

    version: int = 0
    tables: Mapping[str, tuple[Part, ...]] = field(default_factory=dict)
    applied: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    def with_table(self, name: str, parts: Iterable[Part]) -> "Commit":
        return replace(self, tables={**self.tables, name: tuple(parts)})

    def adding(self, name: str, folder: str) -> "Commit":
        return self.with_table(name, (*self.tables.get(name, ()), Part(folder)))

    def removing(self, name: str, removal: Removal) -> "Commit":
        return self.with_table(name, [replace(part, removed=(*part.removed, removal)) for part in self.tables[name]])

    def applying(self, source: str, batches: Mapping[str, int]) -> "Commit":
        return replace(self, applied={**self.applied, source: {**self.applied.get(source, {}), **batches}})

    def to_json(self) -> str:
        tables = {name: [[part.folder, [[removal.columns, removal.folder] for removal in part.removed]] for part in parts]
                  for name, parts in self.tables.items()}
        return json.dumps({"tables": tables, "applied": self.applied})

    @classmethod
    def from_json(cls, version: int, text: str) -> "Commit":
        stored = json.loads(text)
        tables = {name: tuple(Part(folder, tuple(Removal(tuple(columns), keys) for columns, keys in removed))
                              for folder, removed in parts) for name, parts in stored["tables"].items()}
        return cls(version, tables, stored["applied"])


class ChangedMeanwhile(RuntimeError):
    """Another writer changed the tables that a change was computed from; run it again."""


class SharedFiles:
    """Small files and listings on the file system that a path belongs to."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.no_options = spark.sparkContext._gateway.new_array(self.jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def _open(self, path: str):
        target = self.jvm.org.apache.hadoop.fs.Path(path)
        system = target.getFileSystem(self.conf)
        return system, system.makeQualified(target)

    def names(self, folder: str) -> list[str]:
        system, target = self._open(folder)
        return [status.getPath().getName() for status in system.listStatus(target)] if system.exists(target) else []

    def full_name(self, path: str) -> str:
        return self._open(path)[1].toString()

    def read(self, path: str) -> str:
        system, target = self._open(path)
        stream = system.open(target)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Write a file that appears complete or not at all; False if the name is taken."""
        system, target = self._open(path)
        draft = self.jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = system.create(draft)
        stream.write(text.encode())
        stream.close()
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self.conf)
        try:
            with _one_rename_at_a_time:
                context.rename(draft, target, self.no_options)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception.getClass()):
                raise
            system.delete(draft, False)
            return False

    def delete(self, folder: str) -> None:
        system, target = self._open(folder)
        system.delete(target, True)


class TableSet:
    """The tables under one folder, which are committed together."""

    def __init__(self, spark: SparkSession, root: str):
        limit_listing_tasks(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)
        self._made: set[str] = set()
        self._sizes: dict[str, list[int]] = {}

    # commits -----------------------------------------------------------------------
    def last(self) -> Commit:
        """The newest commit; an empty one before the first."""
        versions = [int(name[:-5]) for name in self.files.names(f"{self.root}/commits") if name.endswith(".json")
                    and not name.startswith(".")]
        return self.at(max(versions)) if versions else Commit()

    def at(self, version: int) -> Commit:
        return Commit.from_json(version, self.files.read(f"{self.root}/commits/{version:08d}.json"))

    def publish(self, change: Callable[[Commit], Commit], computed_from: Commit | None = None,
                names: Iterable[str] = ()) -> Commit:
        """Commit ``change`` of the newest commit.

        If another writer commits first, the change is made again on top of that,
        unless the tables ``names`` differ from the commit that the change was computed
        from. A change that returns its input commits nothing.
        """
        names = list(names)
        while True:
            before = self.last()
            if computed_from and any(before.tables.get(name) != computed_from.tables.get(name) for name in names):
                raise ChangedMeanwhile(f"{self.root}: {', '.join(names)}")
            after = change(before)
            if after is before:
                return before
            after = replace(after, version=before.version + 1)
            if self.files.create(f"{self.root}/commits/{after.version:08d}.json", after.to_json()):
                return after

    # data --------------------------------------------------------------------------
    def write(self, rows: DataFrame, name: str, split_by: str | None = None) -> tuple[str, int]:
        """Write rows to a new folder that no commit names yet; returns it and their number.

        The rows are counted while they are written. With ``split_by``, the folder holds
        one folder with one file for each value of that column.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        self._made.add(folder)
        seen = Observation(f"write_{folder}")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        if split_by:
            # A fixed number of tasks, because many small files take long to write even if they hold few rows.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows.repartition(tasks, split_by).withColumn("_part", F.col(split_by)).write.partitionBy("_part") \
                .parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        else:
            rows.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        return folder, int(seen.get["rows"])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, tuple[str, int]]:
        """``write`` for several tables; they share the cluster."""
        with ThreadPoolExecutor(max(1, min(4, len(tables)))) as pool:
            return dict(zip(tables, pool.map(lambda name: self.write(tables[name], name), tables)))

    def open(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{folder}")

    def read(self, name: str, commit: Commit | None = None, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a table as of ``commit``, by default the newest; a table without parts needs a ``schema``."""
        return self.read_parts((commit or self.last()).tables[name], schema)

    def read_parts(self, parts: Sequence[Part], schema: T.StructType | None = None) -> DataFrame:
        alike: dict[tuple[Removal, ...], list[str]] = {}
        for part in parts:
            alike.setdefault(part.removed, []).append(f"{self.root}/{part.folder}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        tables = [self._without(reader.parquet(*folders), removed) for removed, folders in alike.items()]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], schema)

    def _without(self, rows: DataFrame, removed: tuple[Removal, ...]) -> DataFrame:
        for columns in dict.fromkeys(removal.columns for removal in removed):
            keys = self.spark.read.parquet(*[f"{self.root}/{r.folder}" for r in removed if r.columns == columns])
            keys = keys.select(*[F.col(c).alias(f"_gone_{c}") for c in columns])
            rows = rows.join(keys, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_gone_{c}")) for c in columns]), "left_anti")
        return rows

    def write_removal(self, keys: DataFrame, name: str) -> Removal:
        """Write the distinct keys of rows to remove from a table."""
        return Removal(tuple(keys.columns), self.write(keys.distinct(), f"{name}-removed")[0])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], int]:
        """Write tables anew and commit them together; returns readers of them and their total rows."""
        written = self.write_all(tables)
        self.publish_folders({name: folder for name, (folder, _) in written.items()})
        return {name: self.open(folder) for name, (folder, _) in written.items()}, sum(n for _, n in written.values())

    def publish_folders(self, folders: Mapping[str, str]) -> Commit:
        """Let each table consist of one written folder from now on."""
        return self.publish(lambda last: reduce(
            lambda commit, item: commit.with_table(item[0], [Part(item[1])]), folders.items(), last))

    # upkeep ------------------------------------------------------------------------
    def file_sizes(self, name: str, commit: Commit) -> dict[Part, list[int]]:
        """Bytes of the data files of every part of a table; Spark lists them in parallel.

        A folder never changes after it was written, so each is listed once.
        """
        unknown = {part.folder: [] for part in commit.tables[name] if part.folder not in self._sizes}
        if unknown:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
                .load(sorted({f"{self.root}/{'/'.join(folder.split('/')[:2])}" for folder in unknown})).select("path", "length")
            above = len(self.files.full_name(self.root)) + 1
            for path, length in files.collect():
                folder = path[above:].rsplit("/", 1)[0]
                if folder in unknown:
                    unknown[folder].append(length)
            self._sizes.update(unknown)
        return {part: self._sizes[part.folder] for part in commit.tables[name]}

    def compact(self, names: Sequence[str], small_bytes: int = 64 << 20, file_bytes: int = 192 << 20,
                order: Sequence[str] = ()) -> Commit:
        """Merge the parts that hold small files into few large ones, in one commit for all tables.

        Tables with at most one file below ``small_bytes`` stay as they are. Readers
        see all old files or all new ones; parts added meanwhile are kept. Rows are
        laid out by the columns in ``order``, so that filters on these can skip files.
        """
        before, merged = self.last(), {}
        for name in names:
            sizes = self.file_sizes(name, before)
            if sum(size < small_bytes for found in sizes.values() for size in found) > 1:
                merged[name] = {part: sum(found) for part, found in sizes.items()
                                if not found or min(found) < small_bytes or part.removed}

        def in_large_files(name: str) -> DataFrame:
            rows, files = self.read_parts(list(merged[name])), max(1, sum(merged[name].values()) // file_bytes)
            return rows.coalesce(1) if files == 1 else rows.repartitionByRange(files, *order, F.xxhash64(*rows.columns))

        written = self.write_all({name: in_large_files(name) for name in merged})

        def swap(last: Commit) -> Commit:
            for name, parts in merged.items():
                if not set(parts) <= set(last.tables[name]):
                    return last
                kept = [part for part in last.tables[name] if part not in parts]
                last = last.with_table(name, [Part(written[name][0]), *kept])
            return last

        after = self.publish(swap)
        if merged and any(written[name][0] not in {part.folder for part in after.tables[name]} for name in merged):
            # Rows were removed from a merged part meanwhile.
            return self.compact(names, small_bytes, file_bytes, order)
        return after

    def unused(self) -> list[str]:
        """Folders written through this object that the newest commit doesn't name."""
        used = {folder for parts in self.last().tables.values() for part in parts
                for folder in (part.folder, *[removal.folder for removal in part.removed])}
        return [made for made in sorted(self._made) if not any(f"{folder}/".startswith(f"{made}/") for folder in used)]

    def remove_unused(self) -> None:
        """Delete the ``unused`` folders. Call it when no reader can still be using an earlier commit."""
        for folder in self.unused():
            self.files.delete(f"{self.root}/{folder}")
            self._made.discard(folder)
