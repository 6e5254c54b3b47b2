"""Intermediate tables of one operator run, in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import shared_work_root


class Workspace:
    """Writes DataFrames as Parquet and reads them back, which cuts their lineage.

    Losing an executor costs a read of the files, not the steps before them.
    ``drop`` removes tables of this workspace that are no longer needed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = f"{shared_work_root(spark)}/corpus/{label}-{uuid.uuid4().hex[:12]}"
        self._made: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A folder of this workspace that does not exist yet."""
        path = f"{self._root}/{name}-{len(self._made):04d}"
        self._made[path] = name
        return path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the tables saved under these names."""
        jvm, conf = self._spark.sparkContext._jvm, self._spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p, name in self._made.items() if name in names]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self._made[path] = ""
