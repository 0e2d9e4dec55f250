"""Reply trees formatted as conversations.

Messages answer one another.  Self-joins of the parent table with itself double the
distance they reach, so few of them list every root-to-leaf path; the paths of a tree
are ranked by score, and each chosen one becomes one formatted conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activetext.llm.stored import StoredTables

TURN, BODY, END = "[INST]", "[/INST]", "</s>"
#: An opening bracket, any backslashes, and the rest of a control string.
_REST = r"(?=/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every control string, so none is left whole."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def reply_paths(messages: DataFrame, tables: StoredTables, branches: int) -> DataFrame:
    """(conv_id, leaf, message_id, above) for the messages on the best paths of each conversation.

    ``above`` is the number of replies below a message on its path.
    """
    up = messages.where("parent_id is not null").select("conv_id", "message_id", F.col("parent_id").alias("to"))
    jumps = []
    while not (up := tables.put(up)).isEmpty():
        jumps.append(up)
        further = up.select("conv_id", F.col("message_id").alias("to"), F.col("to").alias("next"))
        up = up.join(further, ["conv_id", "to"]).select("conv_id", "message_id", F.col("next").alias("to"))
    paths = messages.select("conv_id", "message_id", F.col("message_id").alias("leaf"), F.lit(0).alias("above"))
    if jumps:
        answered = jumps[0].select("conv_id", F.col("to").alias("message_id")).distinct()
        paths = paths.join(answered, ["conv_id", "message_id"], "left_anti")
    for k in reversed(range(len(jumps))):
        higher = paths.join(jumps[k], ["conv_id", "message_id"])
        higher = higher.select("conv_id", F.col("to").alias("message_id"), "leaf", (F.col("above") + 2**k).alias("above"))
        paths = tables.put(paths.unionByName(higher))
    scored = paths.join(messages.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
    scored = scored.groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("score"), "leaf"))
    best = scored.withColumn("branch", rank).where(F.col("branch") <= branches)
    return paths.join(best.select("conv_id", "leaf", "branch"), ["conv_id", "leaf"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best-scored paths of each reply tree, one formatted text each.

    ``messages`` has conv_id, message_id (unique in its conversation), parent_id, role, text
    and score; other columns are not read.  A message whose parent is null, missing or not
    earlier starts a tree.  Returns conv_id, branch (1 is the best mean score, ties go to the
    earlier leaf), formatted, and loss_spans: start (from 0) and length, in characters, of
    the assistant's texts in ``formatted``.  Null roles and texts count as empty; rows
    without conv_id or message_id are left out.
    """
    tables = StoredTables(messages.sparkSession, "chat")
    rows = messages.select("conv_id", "message_id", "parent_id", "role", "text", "score")
    rows = rows.where("conv_id is not null and message_id is not null")
    present = rows.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("present")).distinct()
    rows = rows.join(present, ["conv_id", "parent_id"], "left")
    known = F.col("present") & (F.col("parent_id") < F.col("message_id"))
    rows = tables.put(rows.withColumn("parent_id", F.when(known, F.col("parent_id"))).drop("present"))

    body = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(BODY))
    turns = rows.select("conv_id", "message_id", (F.col("role") == "assistant").alias("learned"), head.alias("head"), body.alias("body"))
    turns = reply_paths(rows, tables, branches).join(turns, ["conv_id", "message_id"])
    piece = F.concat("head", "body", F.lit(END))
    path = Window.partitionBy("conv_id", "branch").orderBy(F.desc("above"))
    before = F.sum(F.char_length(piece)).over(path) - F.char_length("body") - len(END)
    turns = turns.select("conv_id", "branch", F.struct(
        (-F.col("above")).alias("at"), piece.alias("piece"), "learned",
        F.struct(before.alias("start"), F.char_length("body").cast("bigint").alias("length")).alias("span"),
    ).alias("turn"))
    whole = turns.groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "conv_id", "branch", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.split_part(F.substr(p, F.lit(len(TURN) + 1)), F.lit(BODY), F.lit(1))).alias("role"),
        unescaped(F.split_part(p, F.lit(BODY), F.lit(2))).alias("text"),
    ))


def turns_as_messages(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as messages that each answer the one before.

    Null turns come first; rows of one turn are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    return rows.withColumns({"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what reads back from its formatted text."""
    rows = format_conversations(turns_as_messages(conversations))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    rows = rows.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
