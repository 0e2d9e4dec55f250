"""Stored text features: every text is cleaned and hashed once per feature model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType
from pyspark.storagelevel import StorageLevel

from activetext.operators.features import features_array, featurize
from activetext.sources.files import read_if_present

#: Features are stored as sparse vectors: a text has few of the terms.
FEATURE_SCHEMA = StructType().add("text", StringType()).add("features", VectorUDT()).add("run", IntegerType())
RUN_SCHEMA = "run int, reused bigint, computed bigint"


class TextFeatures:
    """The features that ``model`` gives to texts, in a table under ``root`` with one row per text.

    Each feature model has a folder of its own, named by its id, which saving and loading keep.
    Texts are compared exactly; null counts as empty.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, model: PipelineModel):
        self.spark = spark
        self.model = model
        self.root = f"{root.rstrip('/')}/{model.uid}"

    def _stored(self) -> DataFrame:
        stored = read_if_present(self.spark, f"{self.root}/texts", FEATURE_SCHEMA)
        return self.spark.createDataFrame([], FEATURE_SCHEMA) if stored is None else stored

    def read(self) -> DataFrame:
        """text, features (the vector's values) and run, which added the text."""
        return self._stored().withColumn("features", features_array("features"))

    def runs(self) -> DataFrame | None:
        """For every refresh its run number, and how many texts it found stored and how many it computed."""
        return read_if_present(self.spark, f"{self.root}/runs", RUN_SCHEMA)

    def refresh(self, texts: DataFrame, run: int) -> dict:
        """Add the texts of ``texts`` (column text) that are not stored yet; returns the run's counts."""
        wanted = texts.select(F.coalesce("text", F.lit("")).alias("text")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            before = self._stored().count()
            new = wanted.join(self._stored().select("text"), "text", "left_anti")
            rows = featurize(self.model, new).select("text", "features", F.lit(run).alias("run"))
            rows.write.mode("append").parquet(f"{self.root}/texts")
            computed = self._stored().count() - before
            counts = {"run": run, "reused": wanted.count() - computed, "computed": computed}
        finally:
            wanted.unpersist()
        self.spark.createDataFrame([counts], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return counts
