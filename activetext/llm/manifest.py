"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a language are the leaves of a tree in which every node is the digest of up to
two nodes below it; the languages' tops are the leaves of one more tree.  A tree is cut into
superblocks.  On the way up each superblock is reduced to its top, and the tops form the next,
far shorter row of nodes.  On the way down each superblock is cogrouped with the nodes that a
proof needs from outside it, so one task finishes the proofs of its leaves without the others.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.llm.stored import StoredTables
from activetext.operators.ordering import RANK, rank_rows

#: Levels of the tree inside a superblock, which has up to 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 12
#: Marks of a sibling that stands to the left or right of a node.
LEFT, RIGHT = "<", ">"


def digest(parts: list[str]) -> str:
    """SHA-256 of the joined parts in lower-case hex."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(n_chars: Column) -> Column:
    """The leaf of a row: every field as its byte count, a colon and its value, or a dash for null."""
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]
    fields = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def subtree(nodes: list[str], size: int, block_levels: int) -> list[list[str]]:
    """The levels of a superblock from its nodes to its top, in a tree with ``size`` nodes in their row."""
    levels = [nodes]
    for _ in range(min(block_levels, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """For every level below the top the other node of a node's run, marked with its side; empty for a run of one."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append((LEFT if other < place else RIGHT) + level[other] if other < len(level) else "")
        place >>= 1
    return path


def folded(node: str, path: list[str]) -> str:
    """The top that ``node`` and its siblings lead to."""
    for other in path:
        node = digest([other[1:], node] if other[:1] == LEFT else [node, other[1:]])
    return node


def _rows_up(nodes: DataFrame, tables: StoredTables, block_levels: int) -> list[DataFrame]:
    """``nodes`` and, above them, rows of superblock tops, the last with one node per tree."""
    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        tree, pos, size = (int(pdf[c].iloc[0]) for c in ("tree", "pos", "size"))
        node = subtree(pdf["node"].tolist(), size, block_levels)[-1][0]
        above = (tree, pos >> block_levels, -(-size >> block_levels), node)
        return pd.DataFrame([above], columns=["tree", "pos", "size", "node"])

    rows = [nodes]
    while len(rows) == 1 or not rows[-1].where("size > 1").isEmpty():
        blocks = rows[-1].select("tree", "pos", "size", "node").groupBy("tree", F.shiftright("pos", block_levels))
        rows.append(tables.put(blocks.applyInPandas(top, "tree bigint, pos bigint, size bigint, node string")))
    return rows


def _exchange(nodes: DataFrame, outer: DataFrame, finish, schema: str, block_levels: int) -> DataFrame:
    """``finish(node row, whole path, outer row)`` for every node; ``outer`` has the path from each superblock's top."""
    names = [c.split()[0] for c in schema.split(", ")]

    def finish_block(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("pos")
        levels = subtree(inner["node"].tolist(), int(inner["size"].iloc[0]), block_levels)
        outer_row = next(above.itertuples(index=False))
        rest = list(outer_row.path)
        rows = [finish(row, siblings(levels, k) + rest, outer_row) for k, row in enumerate(inner.itertuples(index=False))]
        return pd.DataFrame(rows, columns=names)

    inner = nodes.groupBy("tree", F.shiftright("pos", block_levels).alias("block"))
    return inner.cogroup(outer.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(finish_block, schema)


def _paths_down(rows: list[DataFrame], paths: DataFrame, tables: StoredTables, block_levels: int) -> DataFrame:
    """The paths of the nodes in ``rows[0]``, given those of the tops in ``rows[-1]``."""
    for nodes in reversed(rows[:-1]):
        paths = tables.put(_exchange(
            nodes, paths, lambda row, path, outer: (row.tree, row.pos, path, outer.subroot),
            "tree bigint, pos bigint, path array<string>, subroot string", block_levels,
        ))
    return paths


def merkle_manifest(docs: DataFrame, tampered: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, subroot, root and proof of every row of ``docs`` (doc_id, source, lang, n_chars, text).

    Leaves of a language ascend by doc_id.  Returns doc_id, leaf, subroot (the top of its
    language's tree), root, proof_sha256 (digest of the row's siblings from the leaf up),
    folded_root (what the row as it is now and its siblings lead to) and verified, whether that
    is the root.  ``tampered`` is a condition for rows to change after the manifest is made:
    their n_chars grows by 1, so their proofs fail.

    Nulls are values of their own: rows without lang form a tree, which comes first, and rows
    without doc_id come first in theirs.  Repeated rows are leaves each; rows that share a doc_id
    are ordered by their leaves.  A single row is its own root.  An empty table gives no rows.
    Other columns are not read.
    """
    tables = StoredTables(docs.sparkSession, "manifest")
    leaf = leaf_digest(F.col("n_chars"))
    now = leaf if tampered is None else F.when(tampered, leaf_digest(F.col("n_chars") + 1)).otherwise(leaf)
    leaves = rank_rows(docs.select("doc_id", "lang", leaf.alias("node"), now.alias("now")), [
        F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "node",
    ])
    trees = tables.put(leaves.groupBy(F.col("lang").alias("_lang")).agg(F.min(RANK).alias("tree"), F.count("*").alias("size")))
    leaves = leaves.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = tables.put(leaves.select("doc_id", "tree", (F.col(RANK) - F.col("tree")).alias("pos"), "size", "node", "now"))

    rows = _rows_up(leaves, tables, block_levels)
    subroots = rank_rows(rows[-1].select(F.col("tree").alias("own"), F.col("node").alias("subroot")), ["own"])
    subroots = tables.put(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col(RANK) - 1).alias("pos"), F.lit(trees.count()).cast("bigint").alias("size"),
        F.col("subroot").alias("node"), "own",
    ))
    top = _rows_up(subroots, tables, block_levels)
    root = (top[-1].first() or {"node": None})["node"]
    paths = top[-1].select("tree", "pos", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    paths = _paths_down(top, paths, tables, block_levels).drop("tree", "subroot").join(subroots.drop("tree"), "pos")
    paths = paths.select(F.col("own").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "path", F.col("node").alias("subroot"))
    paths = _paths_down(rows[1:], paths, tables, block_levels)

    def prove(row, path: list[str], outer) -> tuple:
        end = folded(row.now, path)
        return row.doc_id, row.node, outer.subroot, root, digest([p[1:] for p in path]), end, end == root

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    return _exchange(leaves, paths, prove, schema, block_levels)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents; of about one in seven, chosen by a checksum of doc_id, n_chars changes afterwards."""
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle_manifest(spark.read.parquet(f"{folder}/documents.parquet"), tampered)
