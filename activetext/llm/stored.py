"""Intermediate tables in the shared folder.

A written table cuts lineage, so a lost executor repeats only the step at hand,
and a result that several steps read is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activetext.session import new_run_dir


class StoredTables:
    """Tables written by one run, each in a new folder of its own."""

    def __init__(self, spark, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.count = 0

    def put(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from storage."""
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this run wrote and no later step reads."""
        for path in {f.rsplit("/", 1)[0] for f in table.inputFiles()}:
            if f"/{self.root.rsplit('/', 1)[1]}/" in path + "/":
                jvm = self.spark._jvm
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


#: Ids that a broadcast may hold; longer lists are joined by a shuffle.
BROADCAST_IDS = 500_000


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without doc_id stay."""
    ids = StoredTables(docs.sparkSession, "left-out").put(ids.select("doc_id"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)
