"""Ingestion jobs: files, topic records, pool bulk load, keyed post tables.

Jobs that write put their tables under a fresh folder inside the shared
folder of the session (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.operators import features as FT
from activetext.operators import learn, ordering, relational
from activetext.operators.active import initial_fit
from activetext.operators.featurestore import TextFeatures
from activetext.operators.hashtags import daily_hashtags
from activetext.operators.keyed import KeyedDocuments
from activetext.operators.refits import metrics_before_training, rate_labels
from activetext.plans import tables
from activetext.session import new_run_dir
from activetext.sources import topic
from activetext.sources.files import read_csv, read_if_present, write_csv
from activetext.sources.pool import parse_pool, rejected_pool_rows
from activetext.sources.schemas import LABEL_COLUMNS, POST_COLUMNS, POST_SCHEMA
from activetext.sources.versioned import VersionedTable
from activetext.streaming import counts, ingest
from activetext.streaming.classify import SCORED_COLUMNS, SentimentModel, start_classified_append


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every post as CSV with a header and read it back, schema pinned."""
    out = new_run_dir(spark, "posts-csv")
    write_csv(tables.posts(spark, folder), out)
    return read_csv(spark, out, schema=POST_SCHEMA)


def csv_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Write every post as CSV and read it back letting the reader infer types."""
    out = new_run_dir(spark, "posts-csv")
    write_csv(tables.posts(spark, folder), out)
    return read_csv(spark, out, schema=None, infer=True)


def validated_posts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every post with ok/reason; bad rows are written to a quarantine table."""
    checked = relational.validate_posts(tables.posts(spark, folder))
    target = quarantine or new_run_dir(spark, "posts-quarantine")
    checked.filter(~F.col("ok")).write.mode("overwrite").parquet(target)
    return checked


def posts_to_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Send every post to a topic as one JSON message; returns the topic's messages."""
    path = f"{out_dir or new_run_dir(spark, 'topic')}/messages"
    topic.send_messages(topic.posts_to_messages(tables.posts(spark, folder)), path)
    return spark.read.parquet(path).select("value")


def ingest_posts_via_topic(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Send every post to a topic and stream the topic into a post table keyed by id.

    With the ``out_dir`` of an earlier run all posts are sent again, and the consumer goes
    on after the messages that it has read.
    """
    root = out_dir or new_run_dir(spark, "posts-via-topic")
    posts_to_messages(spark, folder, root)
    return _upserted(spark, f"{root}/messages", root).select(*POST_COLUMNS)


def decode_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return topic.decode_records(tables.records(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return topic.quarantine_records(tables.records(spark, folder))


def dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    return topic.dedup_records(tables.records(spark, folder)).select(
        "msg_partition", "msg_offset", "topic", "received_at", "value"
    )


def upsert_posts_batch(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Backfill the keyed post table from all records: latest valid message per id.

    The result replaces what the table held before; readers see the old table
    or the new one.
    """
    root = table_root or new_run_dir(spark, "posts-by-id")
    documents = ingest.keyed_post_documents(spark, root)
    # Copies of a record cannot change the latest message of an id, so the
    # records go straight to the per-id aggregate (one shuffle, by id).
    documents.replace(topic.decode_records(tables.records(spark, folder)))
    return documents.read().select("id", "target", "date", "flag", "user", "text")


def bulk_load_pool(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Replace the pool table with the accepted pool rows; bad ids quarantined."""
    root = table_root or new_run_dir(spark, "pool")
    raw = tables.raw_pool(spark, folder)
    rejected_pool_rows(raw).write.mode("overwrite").parquet(f"{root}/_rejected")
    table = VersionedTable(spark, f"{root}/table")
    table.write(parse_pool(raw), "bulk load")
    return table.read()


def split_dataset(spark: SparkSession, folder: str, init_size: int | None = None,
                  test_size: int | None = None, pool_size: int | None = None, seed: int = 42,
                  out_dir: str | None = None) -> DataFrame:
    """Initial set (first by id), test and pool (random) and the label lookup.

    Sizes left out are a twelfth of the posts for the initial and the test set, and ten times
    that for the pool: 10,000, 10,000 and 100,000 of 120,000 posts.

    Fails before writing anything when the rows after the initial set are
    fewer than test_size + pool_size.  Writes the three sets and the lookup
    as CSV with header and a count per label for each set.
    """
    posts = tables.posts(spark, folder)
    share = posts.count() // 12
    init_size = share if init_size is None else init_size
    test_size = share if test_size is None else test_size
    pool_size = 10 * share if pool_size is None else pool_size
    by_id = ordering.rank_rows(posts, [F.col("id")])
    init = by_id.filter(F.col(ordering.RANK) <= init_size).drop(ordering.RANK)
    rest = by_id.filter(F.col(ordering.RANK) > init_size).drop(ordering.RANK)
    n_rest = rest.count()
    if n_rest < test_size + pool_size:
        raise ValueError(
            f"{n_rest} rows after the initial set; test and pool need {test_size + pool_size}"
        )
    drawn = ordering.rank_rows(ordering.with_random_key(rest, seed), ["_r"])
    rank = F.col(ordering.RANK)
    chosen = drawn.filter(rank <= test_size + pool_size).select(
        F.when(rank <= test_size, "test").otherwise("pool").alias("split"), *POST_COLUMNS
    )
    result = init.select(F.lit("init").alias("split"), *POST_COLUMNS).unionByName(chosen)
    root = out_dir or new_run_dir(spark, "split")
    stored = f"{root}/_all"
    result.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    for name in ("init", "test", "pool"):
        write_csv(result.filter(F.col("split") == name).select(*POST_COLUMNS), f"{root}/{name}")
    write_csv(result.select(*LABEL_COLUMNS), f"{root}/label")
    result.groupBy("split", "target").count().write.mode("overwrite").parquet(f"{root}/label_counts")
    return result


def stream_decode_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream all records into the decoded post table, then read the table."""
    root = out_dir or new_run_dir(spark, "stream-decoded")
    records = ingest.read_topic_stream(spark, tables.records_glob(folder))
    query = ingest.start_decoded_append(
        records, f"{root}/posts", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return ingest.read_decoded(spark, f"{root}/posts")


def _upserted(spark: SparkSession, records: str, root: str) -> DataFrame:
    """The keyed post table under ``root`` after all records of a topic have been merged."""
    query = ingest.start_keyed_upsert(
        ingest.read_topic_stream(spark, records), f"{root}/posts", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return ingest.keyed_post_documents(spark, f"{root}/posts").read()


def stream_upsert_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream all records into the keyed post table, then read the table."""
    posts = _upserted(spark, tables.records_glob(folder), out_dir or new_run_dir(spark, "stream-upsert"))
    return posts.select("id", "target", "date", "flag", "user", "text")


def stream_hourly_sentiment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Posts per UTC hour and label, kept up to date as records arrive; late and edited posts are put right."""
    root = out_dir or new_run_dir(spark, "hourly-sentiment")
    records = ingest.read_topic_stream(spark, tables.records_glob(folder))
    counts.start_hourly_counts(records, f"{root}/counts", f"{root}/_checkpoint").awaitTermination()
    return counts.read_hourly_counts(spark, f"{root}/counts")


def stream_classify_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Sentiment of every valid record of the topic, by a model trained on all labelled posts.

    With the ``out_dir`` of an earlier run its saved model is used again, and the stream goes on
    after the records that it has scored.
    """
    root = out_dir or new_run_dir(spark, "classified-posts")
    if not SentimentModel.is_saved(spark, f"{root}/model"):
        SentimentModel.fit(tables.posts(spark, folder)).save(f"{root}/model")
    records = ingest.read_topic_stream(spark, tables.records_glob(folder))
    start_classified_append(
        records, f"{root}/model", f"{root}/posts", f"{root}/quarantine", f"{root}/_checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{root}/posts").select(*SCORED_COLUMNS)


def evaluate_on_ingested_posts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train on labelled posts, test on the posts that the topic brought, and add the result to the metrics.

    Posts of the topic are left out of training.  Returns the whole metrics table; a further run
    with the same ``out_dir`` replaces its own row.
    """
    root = out_dir or new_run_dir(spark, "ingested-evaluation")
    ingested = _upserted(spark, tables.records_glob(folder), root)
    training = relational.posts_not_in_pool(tables.posts(spark, folder), ingested)
    run = new_run_dir(spark, "ingested-evaluation-run")
    features, training = FT.fit_featurize(training, f"{run}/training")
    classifier, _, _, n_training = initial_fit(training)
    SentimentModel(features, classifier).save(f"{run}/model")
    test = FT.featurize(features, ingested.where("target in (0, 4)"))
    row = learn.evaluate(classifier, test, n_training)

    metrics = KeyedDocuments(spark, f"{root}/metrics", ["n_new_samples"], ["written_at"])
    metrics.merge(tables.metric_writes(spark, folder))
    metrics.merge(row.withColumn("written_at", F.current_timestamp()))
    return metrics.read()


def refresh_post_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored features of all texts of the pool (run 1) and of the topic's posts (run 2), each computed once.

    With the ``out_dir`` of an earlier run its saved feature model and table are used again.
    """
    root = out_dir or new_run_dir(spark, "post-features")
    if read_if_present(spark, f"{root}/complete") is None:
        FT.fit_features(tables.posts(spark, folder)).save(f"{root}/model")
        spark.range(1).write.parquet(f"{root}/complete")
    store = TextFeatures(spark, f"{root}/features", PipelineModel.load(f"{root}/model"))
    store.refresh(tables.raw_pool(spark, folder), 1)
    store.refresh(_upserted(spark, tables.records_glob(folder), root), 2)
    return store.read()


def hashtag_daily_sentiment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hashtags of each day in the current posts of the topic: use, authors, mood, and use in the week before."""
    return daily_hashtags(_upserted(spark, tables.records_glob(folder), out_dir or new_run_dir(spark, "hashtags")))


def find_label_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How believable each post's label is to a model of other posts; the least believable ones are worth a check.

    Post ids hold the time in their high bits, so copies and neighbours of a post share its fold.
    """
    posts = tables.posts(spark, folder).where("target in (0, 4)")
    fold = F.pmod(F.shiftright("id", 22), F.lit(10)).cast("int")
    return rate_labels(posts.select("id", "target", "text", fold.alias("fold")))


def retrain_weekly(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each week's newly received posts, classified by a model of all posts received before that week."""
    posts = stream_decode_posts(spark, folder, out_dir).where("target in (0, 4)")
    return metrics_before_training(posts.withColumn("week", F.to_date(F.date_trunc("week", "received_at"))), "week")
