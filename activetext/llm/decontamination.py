"""Benchmark items inside training documents: size-partitioned MinHash containment search.

An item is a set of hashed five-word shingles.  Of an item with n shingles, a document
that contains a share t of them lacks at most (1 - t) n, so it holds at least one of the
item's (1 - t) n + 1 smallest hashes: these are the item's MinHash sketch.  Items are
partitioned by size.  The sketch of a short item reaches far up the range of hashes, that of a
long one hardly beyond its share 1 - t, so each partition has its own cutoff: a document is
searched for the items of a partition by its hashes up to that cutoff, and only if it is long
enough to contain one.  Equal hashes in both sketches make a candidate, which is verified on
all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from activetext.llm.columns import bind, plain_words, shingles
from activetext.llm.stored import StoredTables

#: Tables of up to this many hashes are broadcast.
BROADCAST_SHINGLES = 500_000


def size_sketches(doc: Column, cutoffs: list[Row], containment: float) -> Column:
    """The hashes that a document is searched by: (size_class, shingle) for each size class that fits into it."""
    def one(d: Column, c: Row) -> Column:
        low = F.filter(d, lambda h: (h <= c["cutoff"]) & (F.size(d) >= containment * 2 ** c["size_class"] - 1e-9))
        return F.transform(low, lambda h: F.struct(F.lit(c["size_class"]).alias("size_class"), h.alias("shingle")))

    return bind(doc, lambda d: F.flatten(F.array(*[one(d, c) for c in cutoffs])))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8
) -> DataFrame:
    """Documents that contain at least a share ``containment`` of a benchmark item's shingles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are not
    read.  Returns one row per document and item: doc_id, item_id (the smallest of items
    with the same shingles), containment.  Null and empty texts, and items of fewer than
    ``words`` words, have no shingles and match nothing.  Rows without doc_id are left
    out; repeated rows give one result row.
    """
    tables = StoredTables(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col("item_id"), F.array_sort(shingles(plain_words(F.col("text")), words)).alias("item"))
    items = items.where("size(item) > 0").groupBy("item").agg(F.min("item_id").alias("item_id"))
    items = tables.put(items.withColumn("size_class", F.floor(F.log2(F.size("item"))).cast("int")))
    missing = F.floor(F.size("item") * (1 - containment) + 1e-9).cast("int")
    sketches = items.select("item_id", "size_class", F.explode(F.slice("item", F.lit(1), missing + 1)).alias("shingle"))
    cutoffs = sketches.groupBy("size_class").agg(F.max("shingle").alias("cutoff"), F.count("*").alias("n")).collect()
    hashed = docs.where("doc_id is not null").select("doc_id", shingles(plain_words(F.col("text")), words).alias("doc"))
    cutoffs = cutoffs or [Row(size_class=0, cutoff=-(2**63), n=0)]
    met = hashed.select("doc_id", "doc", F.explode(size_sketches(F.col("doc"), cutoffs, containment)).alias("s"))
    met = met.select("doc_id", "doc", "s.*")
    if sum(c["n"] for c in cutoffs) <= BROADCAST_SHINGLES:
        found = met.join(F.broadcast(sketches), ["size_class", "shingle"])
    else:  # shuffle hashes and ids alone, then hash the documents found once more
        pairs = met.drop("doc").join(sketches, ["size_class", "shingle"]).select("doc_id", "item_id").distinct()
        found = hashed.join(pairs, "doc_id")
    whole = items.select("item_id", "item")
    if (items.agg(F.sum(F.size("item"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        whole = F.broadcast(whole)
    shared = F.size(F.array_intersect("doc", "item")) / F.size("item")
    found = found.join(whole, "item_id").select("doc_id", "item_id", shared.alias("containment"))
    return found.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: five-word shingles, 0.8 of the item."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark)
