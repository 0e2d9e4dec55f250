"""Topic record decoding, keyed upserts and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from activetext.operators import relational
from activetext.plans import ingest_jobs, tables
from activetext.sources import topic
from activetext.sources.schemas import RECORD_SCHEMA
from activetext.streaming import ingest

T0 = dt.datetime(2009, 4, 6, 10, 0, 0)

# Made-up topic records: valid posts, an edit of id 1, a redelivered copy,
# a tombstone, truncated JSON, an id sent as a string, a word as label.
RECORDS = [
    (0, 0, "t", T0, '{"target": 4, "id": 1, "date": "d", "flag": "NO_QUERY", "user": "a", "text": "hi :)"}'),
    (1, 0, "t", T0 + dt.timedelta(seconds=5), '{"target": 0, "id": 1, "date": "d", "flag": "NO_QUERY", "user": "a", "text": "edit"}'),
    (1, 0, "t", T0 + dt.timedelta(seconds=5), '{"target": 0, "id": 1, "date": "d", "flag": "NO_QUERY", "user": "a", "text": "edit"}'),
    (2, 0, "t", T0, None),
    (3, 0, "t", T0, '{"target": 4, "id": 2, "te'),
    (4, 0, "t", T0, '{"target": 4, "id": "3", "text": "x"}'),
    (5, 0, "t", T0, '{"target": "positive", "id": 4, "user": 12, "text": "y\\n\\"q\\""}'),
    (0, 1, "t", T0 + dt.timedelta(days=2), '{"target": 4, "id": 5, "user": "b"}'),
    (1, 1, "t", T0 - dt.timedelta(hours=1), '{"target": 0, "id": 1, "user": "a", "text": "late"}'),
]


def records_df(spark, rows=RECORDS):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_and_quarantine(spark):
    df = records_df(spark)
    decoded = {(r.msg_partition, r.msg_offset): r for r in topic.decode_records(df).collect()}
    word_label = decoded[(0, 5)]
    assert word_label.target is None and word_label.user is None and word_label.text == 'y\n"q"'
    assert decoded[(1, 0)].text is None
    assert (0, 4) not in decoded
    bad = {(r.msg_offset, r.msg_partition): r.reason for r in topic.quarantine_records(df).collect()}
    assert bad == {(2, 0): "null_value", (3, 0): "not_json", (4, 0): "bad_id"}


def test_dedup_is_idempotent(spark):
    df = records_df(spark)
    once = topic.dedup_records(df)
    assert once.count() == len(RECORDS) - 1
    assert topic.dedup_records(once).count() == once.count()


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        records_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_stream_restart_gives_same_table(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    _write_parts(spark, src, [RECORDS[:4]])
    pattern = os.path.join(src, "*")
    stream = ingest.read_topic_stream(spark, pattern, max_files_per_trigger=1)
    out = os.path.join(base, "posts")
    ingest.start_decoded_append(stream, out, os.path.join(base, "bad"), os.path.join(base, "ck")).awaitTermination()
    _write_parts(spark, os.path.join(base, "in2"), [RECORDS[4:], RECORDS[:2]])
    for name in os.listdir(os.path.join(base, "in2")):
        os.rename(os.path.join(base, "in2", name), os.path.join(src, "later_" + name))
    stream = ingest.read_topic_stream(spark, pattern, max_files_per_trigger=1)
    ingest.start_decoded_append(stream, out, os.path.join(base, "bad"), os.path.join(base, "ck")).awaitTermination()
    table = ingest.read_decoded(spark, out)
    keys = [(r.msg_partition, r.msg_offset) for r in table.collect()]
    assert len(keys) == len(set(keys))
    want = {(r.msg_partition, r.msg_offset) for r in topic.decode_records(records_df(spark)).collect()}
    assert set(keys) == want


def test_stream_upsert_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    _write_parts(spark, src, [RECORDS[:3], RECORDS[3:6], RECORDS[6:]])
    stream = ingest.read_topic_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    ingest.start_keyed_upsert(stream, os.path.join(base, "posts"), os.path.join(base, "bad"),
                              os.path.join(base, "ck")).awaitTermination()
    streamed = ingest.keyed_post_documents(spark, os.path.join(base, "posts")).read()
    latest = {}
    for r in topic.decode_records(records_df(spark)).collect():
        latest[r.id] = max(latest.get(r.id, (T0.replace(year=1),)), (r.received_at, r.msg_partition, r.msg_offset, r.target, r.text))
    assert {r.id: (r.target, r.text) for r in streamed.collect()} == {k: v[3:] for k, v in latest.items()}


def test_only_one_whole_object_is_a_message(spark):
    # Made-up values with something behind or around the object.
    values = ['{"id": 1} tail', '{"id": 2}{"id": 3}', '{"id": 4}]', '{"id": 5}}', '{"id": 6}, {"id": 7}', '[{"id": 8}]', ' {"id": 9} ',
              '{"id": 10},"end of message"] x', '{"id": 12, "id": 11}', '{"id": 1}, "a"]']
    df = records_df(spark, [(k, 0, "t", T0, v) for k, v in enumerate(values)])
    assert [r.id for r in topic.decode_records(df).collect()] == [9, 11]


def test_new_checkpoint_on_an_existing_table(spark):
    base = tempfile.mkdtemp(prefix="checkpoints-")
    for k, rows in enumerate([RECORDS[:2], [*RECORDS[1:3], *RECORDS[6:]]]):
        src = os.path.join(base, f"in{k}")
        os.makedirs(src)
        _write_parts(spark, src, [rows])
        for start, name in ((ingest.start_decoded_append, "rows"), (ingest.start_keyed_upsert, "posts")):
            stream = ingest.read_topic_stream(spark, os.path.join(src, "*"))
            start(stream, os.path.join(base, name), os.path.join(base, "bad-" + name),
                  os.path.join(base, f"ck-{name}-{k}")).awaitTermination()
    keys = [(r.msg_partition, r.msg_offset) for r in ingest.read_decoded(spark, os.path.join(base, "rows")).collect()]
    assert sorted(keys) == [(0, 0), (0, 1), (0, 5), (1, 0), (1, 1)]
    posts = ingest.keyed_post_documents(spark, os.path.join(base, "posts")).read()
    assert {r.id: r.text for r in posts.collect()} == {1: "edit", 4: 'y\n"q"', 5: None}


def test_posts_sent_through_a_topic(spark, data_root):
    folder, root = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="via-topic-")
    posts = [tuple(r) for r in tables.posts(spark, folder).collect()]
    first = [tuple(r) for r in ingest_jobs.ingest_posts_via_topic(spark, folder, root).collect()]
    assert len(first) == len({p[1] for p in posts}) and set(first) <= set(posts)
    assert spark.read.parquet(f"{root}/messages").count() == len(posts)
    again = [tuple(r) for r in ingest_jobs.ingest_posts_via_topic(spark, folder, root).collect()]
    assert {r[1] for r in again} == {r[1] for r in first} and len(again) == len(first) and set(again) <= set(posts)


def test_two_sends_before_one_read_lose_nothing(spark):
    root = tempfile.mkdtemp(prefix="sends-")
    posts = spark.range(200).select(F.lit(4).alias("target"), "id", F.lit("t").alias("text")).repartition(3)
    for half in (posts.where("id < 100"), posts.where("id >= 100")):
        topic.send_messages(topic.posts_to_messages(half), f"{root}/messages")
    for start, read in ((ingest.start_decoded_append, ingest.read_decoded),
                        (ingest.start_keyed_upsert, lambda s, p: ingest.keyed_post_documents(s, p).read())):
        out = f"{root}/{start.__name__}"
        start(ingest.read_topic_stream(spark, f"{root}/messages"), f"{out}/posts", f"{out}/bad", f"{out}/ck").awaitTermination()
        assert sorted(r.id for r in read(spark, f"{out}/posts").collect()) == list(range(200))


def test_hour_of_a_post(spark):
    dates = {  # made-up dates, right and wrong
        "Mon Apr 06 22:19:45 PDT 2009": "2009-04-07 05:00:00", "Tue Jun 30 00:00:00 PDT 2009": "2009-06-30 07:00:00",
        "Mon Feb 30 10:00:00 PDT 2009": None, "Mon Apr 06 24:00:00 PDT 2009": None, "Mon Apr 06 22:19:45 PST 2009": None,
        "Mon Apr 06 22:19:45 PDT 2009\n": None, "Mon Xyz 06 22:19:45 PDT 2009": None, "": None, None: None,
    }
    df = spark.createDataFrame([(d, k) for k, d in enumerate(dates)], "date string, target int")
    got = {r.target: r.hour and str(r.hour) for r in relational.hourly_counts(df).selectExpr("target", "string(hour) hour").collect()}
    assert got == dict(enumerate(dates.values()))
