"""CSV round trips, pool bulk load and the dataset split."""

from __future__ import annotations

from collections import Counter

import pytest

from activetext.plans import ingest_jobs, tables
from activetext.sources.files import read_csv, write_csv
from activetext.sources.pool import parse_pool, rejected_pool_rows
from activetext.sources.schemas import POST_SCHEMA, RAW_POOL_SCHEMA


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up posts with commas, quotes, line breaks, tabs and non-ASCII text.
    rows = [
        (4, 1 << 40, "Mon Apr 06 22:19:45 PDT 2009", "NO_QUERY", "a", 'say "hi", ok'),
        (0, 2, None, "NO_QUERY", "b", "two\nlines\r\nand\ttab"),
        (0, 3, "d", "NO_QUERY", "c", "  spaced  "),
        (4, 4, "d", "NO_QUERY", "d", "ünïcödé 😀 ，"),
        (4, 5, "d", "NO_QUERY", "e", ""),
    ]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    out = str(tmp_path / "csv")
    write_csv(df, out)
    back = read_csv(spark, out).collect()
    want = [r[:5] + ((None if r[5] == "" else r[5]),) for r in rows]
    assert Counter(tuple(r) for r in back) == Counter(want)
    inferred = read_csv(spark, out, schema=None, infer=True)
    assert [f.dataType.simpleString() for f in inferred.schema.fields][:2] == ["int", "bigint"]


def test_pool_ids_are_checked(spark):
    # Made-up pool rows: spaced ids, a non-integer, an overflow and a sign.
    raw = spark.createDataFrame(
        [(" 12 ", "d", "f", "u", "t"), ("1.5", "d", "f", "u", "t"), ("99999999999999999999", None, "f", "u", None),
         ("-7", "d", "f", "u", "t"), ("+8", "d", "f", "u", "t"), (" 13　", "d", "f", "u", "t")],
        RAW_POOL_SCHEMA,
    )
    assert sorted(r.id for r in parse_pool(raw).collect()) == [-7, 12, 13]
    assert rejected_pool_rows(raw).count() == 3


def test_bulk_load_replaces_contents(spark, sf01, tmp_path):
    root = str(tmp_path / "pool")
    first = ingest_jobs.bulk_load_pool(spark, sf01, table_root=root).count()
    second = ingest_jobs.bulk_load_pool(spark, sf01, table_root=root).count()
    assert first == second == tables.pool(spark, sf01).count()


def test_split_dataset_sizes_and_failure(spark, sf01, tmp_path):
    out = ingest_jobs.split_dataset(spark, sf01, init_size=1000, test_size=500, pool_size=2000,
                                    out_dir=str(tmp_path / "split")).collect()
    sizes = Counter(r.split for r in out)
    assert sizes == {"init": 1000, "test": 500, "pool": 2000}
    init_ids = [r.id for r in out if r.split == "init"]
    others = [r.id for r in out if r.split != "init"]
    assert max(init_ids) <= min(others)
    labels = read_csv(spark, str(tmp_path / "split" / "label"), schema=None, infer=True)
    assert labels.count() == 3500
    with pytest.raises(ValueError):
        ingest_jobs.split_dataset(spark, sf01, init_size=1000, test_size=10_000, pool_size=100_000,
                                  out_dir=str(tmp_path / "split2"))
