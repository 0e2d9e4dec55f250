"""Sentiment of posts as they arrive, by models that were trained and saved beforehand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from activetext.operators import learn
from activetext.operators.features import featurize, fit_featurize
from activetext.session import new_run_dir
from activetext.sources.files import read_if_present
from activetext.streaming.ingest import append_new_records, stream_identity

SCORED_COLUMNS = ("msg_partition", "msg_offset", "id", "p_pos", "pred")


@dataclass(frozen=True)
class SentimentModel:
    """A feature model with the classifier that was fitted on its features."""

    features: PipelineModel
    classifier: LogisticRegressionModel

    @staticmethod
    def fit(posts: DataFrame, C: float = 1.0) -> SentimentModel:
        features, posts = fit_featurize(posts.select("text", "target"), new_run_dir(posts.sparkSession, "term-counts"))
        return SentimentModel(features, learn.fit_logistic(posts, C))

    def save(self, path: str) -> None:
        """Save both parts at a new path, and then a mark that they are complete."""
        self.features.save(f"{path}/features")
        self.classifier.save(f"{path}/classifier")
        spark = SparkSession.active()
        spark.range(1).write.parquet(f"{path}/complete")

    @staticmethod
    def load(path: str) -> SentimentModel:
        return SentimentModel(PipelineModel.load(f"{path}/features"), LogisticRegressionModel.load(f"{path}/classifier"))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return read_if_present(spark, f"{path}/complete") is not None

    def score(self, posts: DataFrame) -> DataFrame:
        return learn.predict(self.classifier, featurize(self.features, posts))


def start_classified_append(records: DataFrame, model_path: str, table_root: str, quarantine_root: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score every valid record of a topic once; the saved models are loaded and never refitted."""
    model = SentimentModel.load(model_path)

    def score(posts: DataFrame) -> DataFrame:
        return model.score(posts).select(*SCORED_COLUMNS)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: append_new_records(
            df, batch_id, table_root, quarantine_root, stream_identity(df.sparkSession, checkpoint), score
        )
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
