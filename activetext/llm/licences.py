"""Licence statements in documents, by Dice coefficient over word bigrams.

A statement is a run of as many words as the template has, anywhere in a text.  Two bigram
sets can only reach a Dice coefficient t if they share at least t / (2 - t) of either, so such
a run holds one of any few of the template's bigrams; those with the longest words, which
texts rarely hold by chance, make the candidates.  Runs whose number of different bigrams is
out of bounds are pruned, and the coefficient decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activetext.llm.columns import bind, plain_words

#: Usual statements and notices of common licences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "All rights reserved."),
]


def _bigrams(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order and with repeats."""
    return bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda first, i: F.xxhash64(first, F.get(w, i + 1))
    ))


def _first_bigrams(words: Column, n: Column) -> Column:
    """The hashes of ``n`` different pairs of neighbouring words, longest pairs first."""
    pairs = F.transform(F.slice(words, 1, F.size(words) - 1), lambda first, i: F.struct(
        -F.length(F.concat(first, F.get(words, i + 1))), F.xxhash64(first, F.get(words, i + 1)).alias("bigram")
    ))
    return F.slice(F.array_sort(F.array_distinct(pairs)), F.lit(1), n)["bigram"]


def _closest(runs: DataFrame, among: list[str], longest: int) -> DataFrame:
    """``runs`` without those that overlap a closer one; of equally close ones the longest, then the first, stays."""
    length, rank = F.col("length"), F.struct(-F.col("dice"), -F.col("length"), "licence", "start")
    near = Window.partitionBy(*among).orderBy("start").rangeBetween(-longest, longest)
    rivals = F.collect_set(F.struct("start", "length", rank.alias("rank"))).over(near)
    beaten = F.exists("rivals", lambda r: (
        (r["rank"] < F.col("rank")) & (r["start"] <= F.col("start") + length) & (F.col("start") <= r["start"] + r["length"])
    ))
    return runs.select("*", rank.alias("rank"), rivals.alias("rivals")).where(~beaten).select(runs.columns)


def licence_statements(docs: DataFrame, templates: DataFrame, dice: float = 0.8) -> DataFrame:
    """Licences that ``docs`` (doc_id, text) state anywhere in their texts, also inside a line or over several.

    ``templates`` has licence and text; its bigrams pass through the driver, so it is a table of at
    most some thousand statements.  Returns one row per document and licence: doc_id,
    licence, and dice, the highest coefficient of a run of words with one of its templates.  Of
    runs that overlap, only the closest one counts, for each template and then among templates.  Null and empty texts and texts or templates of fewer than two words match
    nothing; rows without doc_id are left out, and repeated rows give one result row.
    """
    least = dice / (2 - dice)
    known = templates.select("licence", plain_words(F.col("text")).alias("words")).where("size(words) > 1")
    known = known.select("licence", "words", F.array_distinct(_bigrams(F.col("words"))).alias("template"))
    shared = F.ceil(F.size("template") * least - 1e-9).cast("int")
    known = known.select(
        "licence", "template", (F.size("words") - 1).alias("length"),
        F.explode(_first_bigrams(F.col("words"), F.size("template") - shared + 1)).alias("bigram"),
    )
    known_bigrams = [r.bigram for r in known.select("bigram").distinct().collect()]
    longest = known.agg(F.max("length")).first()[0] or 0

    def shared_places(b: Column) -> Column:
        """Where a text holds a template's bigram, with all that a run around it can hold."""
        places = F.filter(F.transform(b, lambda h, at: F.struct(at.alias("at"), h.alias("bigram"))), lambda p: p["bigram"].isin(known_bigrams))
        return bind(F.xxhash64(b), lambda text: F.transform(places, lambda p: F.struct(
            text.alias("text"), F.size(b).alias("size"), p["at"].alias("at"), p["bigram"].alias("bigram"),
            F.slice(b, F.greatest(p["at"] - longest + 1, F.lit(0)) + 1, F.lit(2 * longest)).alias("around"),
        )))

    texts = docs.where("doc_id is not null").select("doc_id", _bigrams(plain_words(F.col("text"))).alias("b"))
    met = texts.select("doc_id", F.explode(bind(F.col("b"), shared_places)).alias("place")).select("doc_id", "place.*")
    met = met.join(F.broadcast(known), "bigram")
    other, length = F.size("template"), F.col("length")
    left_out = F.greatest(F.col("at") - longest + 1, F.lit(0))  # bigrams of the text before ``around``

    def closeness(start: Column) -> Column:
        def of(run: Column) -> Column:
            fits = (F.size(run) >= other * least - 1e-9) & (F.size(run) * least - 1e-9 <= other)
            return F.when(fits, 2 * F.size(F.array_intersect(run, "template")) / (F.size(run) + other))

        return bind(F.array_distinct(F.slice("around", start - left_out + 1, length)), of)

    # All runs that hold the shared bigram; a text shorter than the template is one run.
    first = F.greatest(F.col("at") - length + 1, F.lit(0))
    last = F.greatest(F.least(F.col("at"), F.col("size") - length), first)
    runs = F.transform(F.sequence(first, last), lambda s: F.struct(closeness(s).alias("dice"), (-s).alias("before")))
    met = met.select("doc_id", "text", "licence", F.xxhash64("template").alias("near_to"), "length", F.array_max(runs).alias("run"))
    met = met.where(F.col("run.dice") >= dice).select(
        "doc_id", "text", "licence", "near_to", "length", (-F.col("run.before")).alias("start"), "run.dice"
    ).distinct()

    met = _closest(_closest(met, ["doc_id", "text", "near_to"], longest), ["doc_id", "text"], longest)
    return met.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a common licence."""
    templates = spark.createDataFrame(TEMPLATES, "licence string, text string")
    return licence_statements(spark.read.parquet(f"{folder}/documents.parquet"), templates)
