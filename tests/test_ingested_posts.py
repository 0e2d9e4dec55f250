"""Jobs on posts as they arrive: classification, hourly counts, evaluation and stored features."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activetext.operators import features as FT
from activetext.operators.featurestore import TextFeatures
from activetext.plans import ingest_jobs, relational_jobs, tables
from activetext.sources import topic
from activetext.sources.schemas import RECORD_SCHEMA
from activetext.streaming import classify, counts, ingest


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def made_up_records(rows):
    """Topic records of invented posts: (offset, seconds after the first, id, hour of the day, target)."""
    first = dt.datetime(2009, 4, 6, 10)
    for offset, later, post, hour, target in rows:
        date = None if hour is None else f"Mon Apr 06 {hour:02}:19:45 PDT 2009"
        value = json.dumps({"id": post, "date": date, "target": target, "text": f"text {post % 3}"})
        yield offset, 0, "t", first + dt.timedelta(seconds=later), value


def write_records(spark, folder, name, rows):
    records = spark.createDataFrame(list(made_up_records(rows)), RECORD_SCHEMA)
    records.coalesce(1).write.parquet(f"{folder}/{name}")


BATCHES = [
    [(0, 0, 1, 3, 4), (1, 1, 2, 3, 4), (2, 2, 3, None, 0)],
    [(3, 3, 1, 5, 0), (1, 1, 2, 3, 4), (4, 4, 4, 3, None)],  # an edit and a copy
    [(5, 2, 1, 7, 4), (6, 9, 3, 3, 0), (7, 10, 3, 5, 4)],  # an edit that came too late, and two of one post
]


def test_hourly_counts_equal_a_recount_after_every_batch(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    for k, rows in enumerate(BATCHES):
        write_records(spark, f"{root}/in", f"batch{k}", rows)
        stream = ingest.read_topic_stream(spark, f"{root}/in/*")
        counts.start_hourly_counts(stream, f"{root}/counts", f"{root}/ck").awaitTermination()
        latest = {}
        for offset, later, post, hour, target in sum(BATCHES[: k + 1], []):
            latest[post] = max(latest.get(post, (-1,)), (later, offset, hour and hour + 7, target))
        want = Counter(v[2:] for v in latest.values())
        found = counts.read_hourly_counts(spark, f"{root}/counts").select(F.expr("hour(hour)"), "target", "posts")
        assert {(h, t): n for h, t, n in found.collect()} == want


def test_hourly_counts_take_a_whole_topic_at_once(spark):
    """One batch of 60,000 messages, made up for the test: every post is sent twice, the second time an hour later."""
    root = tempfile.mkdtemp(prefix="hourly-all-")
    rows = [(k, k, k % 30_000, 3 + k // 30_000, 4) for k in range(60_000)]
    write_records(spark, f"{root}/in", "all", rows)
    stream = ingest.read_topic_stream(spark, f"{root}/in/*")
    query = counts.start_hourly_counts(stream, f"{root}/counts", f"{root}/ck")
    try:
        assert query.awaitTermination(45)
    finally:
        query.stop()
    found = counts.read_hourly_counts(spark, f"{root}/counts").selectExpr("hour(hour)", "target", "posts")
    assert [tuple(r) for r in found.collect()] == [(11, 4, 30_000)]


def test_classifying_goes_on_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="classified-")
    posts = [(4 if k % 2 else 0, k, "d", "f", "u", f"text {k % 3} {'good' if k % 2 else 'bad'}") for k in range(40)]
    posts = spark.createDataFrame(posts, "target int, id bigint, date string, flag string, user string, text string")
    classify.SentimentModel.fit(posts).save(f"{root}/model")
    for k, rows in enumerate(BATCHES):
        write_records(spark, f"{root}/in", f"batch{k}", rows)
        stream = ingest.read_topic_stream(spark, f"{root}/in/*")
        classify.start_classified_append(stream, f"{root}/model", f"{root}/posts", f"{root}/bad", f"{root}/ck").awaitTermination()
    columns = list(classify.SCORED_COLUMNS)
    found = [tuple(r) for r in spark.read.parquet(f"{root}/posts").select(*columns).collect()]
    records = topic.dedup_records(spark.read.parquet(f"{root}/in/*"))
    at_once = classify.SentimentModel.load(f"{root}/model").score(topic.decode_records(records)).select(*columns)
    assert sorted(found) == sorted(tuple(r) for r in at_once.collect()) and len(found) == 8


def test_all_valid_records_are_classified(spark, odd):
    found = ingest_jobs.stream_classify_posts(spark, odd).collect()
    valid = topic.dedup_records(topic.decode_records(tables.records(spark, odd)))
    assert {(r.msg_partition, r.msg_offset, r.id) for r in found} == {(r.msg_partition, r.msg_offset, r.id) for r in valid.collect()}
    assert len(found) == valid.count() and all(0 <= r.p_pos <= 1 and r.pred == 4 * (r.p_pos > 0.5) for r in found)


def test_evaluation_keeps_other_metrics_and_replaces_its_own(spark, odd):
    root = tempfile.mkdtemp(prefix="evaluation-")
    before = {r.n_new_samples: r for r in relational_jobs.metrics_upsert(spark, odd).collect()}
    for _ in range(2):
        after = {r.n_new_samples: r for r in ingest_jobs.evaluate_on_ingested_posts(spark, odd, root).collect()}
        ingested = {r.id for r in ingest_jobs.stream_upsert_posts(spark, odd).collect()}
        n = sum(r.id not in ingested for r in tables.posts(spark, odd).collect())
        assert after.keys() == before.keys() | {n} and all(after[k] == before[k] for k in before.keys() - {n})
        assert 0 <= after[n].acc <= 1 and after[n].loss > 0


def test_texts_are_computed_once(spark, odd):
    root = tempfile.mkdtemp(prefix="features-")
    first = ingest_jobs.refresh_post_features(spark, odd, root)
    rows = {r.text: (list(r.features), r.run) for r in first.collect()}
    pool = {r.text or "" for r in tables.raw_pool(spark, odd).collect()}
    posts = ingest_jobs.stream_upsert_posts(spark, odd).select("text")
    assert len(rows) == first.count() and rows.keys() == pool | {r.text or "" for r in posts.collect()}
    assert {t for t, (_, run) in rows.items() if run == 1} == pool

    again = ingest_jobs.refresh_post_features(spark, odd, root)
    assert {r.text: (list(r.features), r.run) for r in again.collect()} == rows
    model = FT.fit_features(tables.posts(spark, odd))
    texts = spark.createDataFrame([(t,) for t in rows], "text string")
    anew = FT.featurize(model, texts).select("text", FT.features_array("features").alias("f"))
    assert {r.text: r.f for r in anew.collect()} == {t: f for t, (f, _) in rows.items()}

    store = TextFeatures(spark, root, model)
    assert store.refresh(posts, 1) == {"run": 1, "reused": 0, "computed": posts.na.fill("").distinct().count()}
    assert store.refresh(posts, 2)["computed"] == 0 and store.runs().count() == 2
    featured = FT.featurize(model, posts)
    assert FT.featurize(model, featured) is featured


def test_features_are_stored_without_their_zeros(spark):
    texts = spark.createDataFrame([("good day",), ("bad day",)], "text string")
    store = TextFeatures(spark, tempfile.mkdtemp(prefix="sparse-"), FT.fit_features(texts))
    store.refresh(texts, 1)
    stored = spark.read.parquet(f"{store.root}/texts").select(F.unwrap_udt("features").alias("v"))
    assert {len(r.v["values"]) for r in stored.collect()} == {2}
    assert {len(r.features) for r in store.read().collect()} == {1000}


@pytest.fixture
def cleaned(monkeypatch):
    """The tables whose texts have been cleaned for features."""
    tables_, clean = [], FT.TextCleaner._transform
    monkeypatch.setattr(FT.TextCleaner, "_transform", lambda self, df: tables_.append(df) or clean(self, df))
    return tables_


def test_a_sentiment_model_cleans_its_posts_once(spark, odd, cleaned):
    classify.SentimentModel.fit(tables.posts(spark, odd))
    assert len(cleaned) == 1


def test_an_evaluation_cleans_training_and_test_posts_once(spark, odd, cleaned):
    ingest_jobs.evaluate_on_ingested_posts(spark, odd)
    assert len(cleaned) == 2
