"""A folder of parquet tables that jobs write, read back and replace.

Parquet has no transactions, and Spark refuses to overwrite a path it is
reading from. A table therefore lives in numbered *generations*
(``<root>/<name>/g00000001``); a replacement is written as the next
generation and becomes current once Spark has committed it (``_SUCCESS``).
Readers always take the newest committed generation. One writer per table
is assumed.

Partitioned tables can instead be maintained in place: only the partitions
a batch touches are rewritten, with Spark's dynamic partition overwrite.
Partitioned writes carry a ``REBALANCE`` hint on the partition columns, so
adaptive execution groups each partition's rows into few, evenly sized files
and splits a partition that is much larger than the rest. A batch merged into
partitions that keep other rows is written as it comes, without that shuffle.

The store removes only generations it created itself in the same process,
so a folder handed to it is never cleared.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import shared_work_root

_GEN_PREFIX = "g"


class TableStore:
    """Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_here: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> TableStore:
        """A fresh store inside the session's shared working folder."""
        root = f"{shared_work_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root)

    # -- file system helpers -------------------------------------------------
    def _path(self, location: str):
        return self._jvm.org.apache.hadoop.fs.Path(location)

    def _fs(self, location: str):
        return self._path(location).getFileSystem(self._hadoop_conf)

    def _exists(self, location: str) -> bool:
        return bool(self._fs(location).exists(self._path(location)))

    def _generations(self, name: str) -> list[int]:
        folder = f"{self.root}/{name}"
        if not self._exists(folder):
            return []
        found = []
        for status in self._fs(folder).listStatus(self._path(folder)):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith(_GEN_PREFIX) and child[1:].isdigit():
                if self._exists(f"{folder}/{child}/_SUCCESS"):
                    found.append(int(child[1:]))
        return sorted(found)

    def _gen_path(self, name: str, gen: int) -> str:
        return f"{self.root}/{name}/{_GEN_PREFIX}{gen:08d}"

    def _remove_own(self, location: str) -> None:
        if location in self._made_here:
            self._fs(location).delete(self._path(location), True)
            self._made_here.discard(location)

    # -- public API ----------------------------------------------------------
    def path(self, name: str) -> str:
        """Folder of a table (its generations live inside)."""
        return f"{self.root}/{name}"

    def location(self, name: str) -> str | None:
        """Folder of the current generation, or None if the table does not exist."""
        gens = self._generations(name)
        return self._gen_path(name, gens[-1]) if gens else None

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def _folders(self, location: str) -> list[str]:
        """Names of the folders directly under ``location``."""
        if not self._exists(location):
            return []
        return sorted(s.getPath().getName() for s in self._fs(location).listStatus(self._path(location)) if s.isDirectory())

    def tables(self, area: str = "") -> list[str]:
        """Names of all tables, those of nested areas (``raw/customers``) included."""
        found = []
        for child in self._folders(f"{self.root}/{area}"):
            name = f"{area}/{child}" if area else child
            if child != "_scratch":
                found += [name] if self._generations(name) else self.tables(name)
        return found

    def partitioning(self, name: str) -> list[str]:
        """Columns by which the current generation of a table is partitioned."""
        location, columns = self.location(name), []
        while parts := [f for f in self._folders(location) if "=" in f]:
            columns.append(parts[0].split("=", 1)[0])
            location = f"{location}/{parts[0]}"
        return columns

    def has_files(self, name: str) -> bool:
        """Whether a table has data files; an empty partitioned table has none and can't be read without a schema."""
        location = self.location(name)
        names = [s.getPath().getName() for s in self._fs(location).listStatus(self._path(location))]
        return any(not n.startswith(("_", ".")) for n in names)

    def superseded(self, name: str) -> list[str]:
        """Folders of older generations, which other processes wrote and the store therefore leaves alone."""
        return [self._gen_path(name, gen) for gen in self._generations(name)[:-1]]

    def read(self, name: str) -> DataFrame:
        location = self.location(name)
        if location is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.spark.read.parquet(location)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next generation and return it read back.

        Reading back cuts the lineage: later steps start from stored files,
        not from the plan that produced them.
        """
        gens = self._generations(name)
        previous = self._gen_path(name, gens[-1]) if gens else None
        target = self._gen_path(name, (gens[-1] + 1) if gens else 1)
        if partition_by:
            df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        else:
            df.write.mode("errorifexists").parquet(target)
        self._made_here.add(target)
        if previous is not None:
            self._remove_own(previous)
        # The written frame's schema is given explicitly, so an empty
        # partitioned table (which has no data files) still reads back.
        return self.spark.read.schema(df.schema).parquet(target)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str], kept: DataFrame | None = None) -> None:
        """Replace, in the current generation, exactly the partitions present in ``df`` and ``kept``.

        ``kept`` holds rows of the table that stay in their partitions. Beside them ``df`` is not shuffled either: each of its
        tasks writes one file per partition, so it should come in few tasks.
        ``df`` may be computed from the partitions it replaces: Spark writes the
        new files to a staging folder and swaps partitions only on commit.
        """
        location = self.location(name)
        if location is None:
            self.replace(name, df, partition_by)
            return
        (
            (df.hint("rebalance", *partition_by) if kept is None else kept.unionByName(df, allowMissingColumns=True))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(location)
        )

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Materialise ``df`` to a scratch folder of this store and read it back."""
        target = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(target)
        self._made_here.add(target)
        return self.spark.read.parquet(target)
