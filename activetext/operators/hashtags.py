"""Use of hashtags by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activetext.functions.text import lowercase
from activetext.operators.relational import post_hour

WORD = r"\p{L}\p{M}\p{Nd}_"
#: A '#' inside a word or after '&' (as in ``&#39;``) starts no hashtag.
HASHTAG = rf"(?<![{WORD}&])#([{WORD}]+)"


def hashtags(text: str) -> Column:
    """The distinct hashtags of a text in lower case, without '#'; each holds a letter."""
    found = F.regexp_extract_all(F.col(text), F.lit(HASHTAG), F.lit(1))
    return F.array_distinct(F.transform(F.filter(found, lambda t: t.rlike(r"\p{L}")), lowercase))


def daily_hashtags(posts: DataFrame, days_before: int = 7) -> DataFrame:
    """Posts, authors and share of positive posts per UTC day and hashtag, with the posts of the days before.

    ``posts`` has date, user, text and target.  Posts without a readable date are left out; the
    share counts posts of label 0 or 4 alone and is null where there are none.
    """
    used = posts.select(
        F.to_date(post_hour("date")).alias("day"), F.explode(hashtags("text")).alias("hashtag"), "user", "target"
    ).where("day is not null")
    # One row per author first: a tag that a third of all posts use is spread over its authors.
    by_author = used.groupBy("day", "hashtag", "user").agg(
        F.count("*").alias("posts"), F.count_if(F.col("target") == 4).alias("positive"),
        F.count_if(F.col("target").isin(0, 4)).alias("labelled"),
    )
    daily = by_author.groupBy("day", "hashtag").agg(
        F.sum("posts").alias("posts"), F.count("user").alias("authors"),
        F.try_divide(F.sum("positive"), F.sum("labelled")).alias("pos_share"),
    )
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    return daily.withColumn("posts_before", F.coalesce(F.sum("posts").over(before), F.lit(0)))
