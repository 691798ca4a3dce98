"""Intermediate tables on the folder that all executors share.

A written table cuts the lineage: a lost executor costs a re-read instead of
a recomputation, and a table read by several later steps is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetspark.sources.workspace import shared_root


class Scratch:
    """Tables of one operator call, in a fresh folder under ``spark.checkpoint.dir``.

    ``drop`` deletes tables that this object wrote once no later step reads
    them.  Tables behind a returned DataFrame stay: the result still reads them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._count = 0
        self._written: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        path = f"{self.base}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(table)] = path
        table._scratch_owner = self  # keeps id(table) unique while the table is in use
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by ``save`` of this object."""
        context = self.spark.sparkContext
        for table in tables:
            path = context._jvm.org.apache.hadoop.fs.Path(self._written.pop(id(table)))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
