"""Text cleaning rules as native Spark column expressions.

Every function takes and returns a ``Column`` and compiles to built-in SQL
expressions (regexp_replace, replace, split, transform, translate, lower), so
cleaning stays inside whole-stage code generation on the executors; no Python
runs per row.

The chain ``clean_text`` applies, in this order: tags, web addresses,
emoticons, slang, punctuation, lower case.  The order matters: a tag eats an
emoticon written inside it, and slang must see a word before its punctuation
goes.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from activetext.functions.dictionaries import (
    EMOTICON_PAIRS,
    EMOTICON_PREFIX,
    PUNCTUATION,
    slang_map,
)

# Unicode white space as Python's str.isspace sees it: the Unicode White_Space
# characters plus the four information separators U+001C..U+001F.  Written out
# so that the Java regex engine matches exactly these characters.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)

# A tag: '<', the shortest run without a line feed, then '>'.  Other line
# breaks (\r, U+0085, U+2028) may lie inside, so the class is written out
# rather than relying on '.'.
TAG_PATTERN = r"<[^\n]*?>"

# A web address: http:// or https:// (lower case) or www. followed by
# everything up to the next white space character.
URL_PATTERN = (
    rf"https?://[^{WHITESPACE_CLASS}]+|www\.[^{WHITESPACE_CLASS}]+"
)

# Separators of the word tokenizer: exactly the six ASCII white space
# characters, one at a time.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Delete each shortest '<...>' that contains no line feed."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_url(c: Column | str) -> Column:
    """Delete web addresses up to the next white space character."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def replace_emoticons(c: Column | str) -> Column:
    """Replace each emoticon, in dictionary order, by EMOJI<name>.

    The replacements are applied one after the other, literally and case
    sensitively, so later keys see the output of earlier ones.
    """
    out = _col(c)
    for key, name in EMOTICON_PAIRS:
        out = F.replace(out, F.lit(key), F.lit(EMOTICON_PREFIX + name))
    return out


@lru_cache(maxsize=1)
def _slang_keys_values() -> tuple[list[str], list[str]]:
    mapping = slang_map()
    return list(mapping.keys()), list(mapping.values())


def slang_lookup() -> Column:
    """The slang dictionary as a literal map<string,string> column."""
    keys, values = _slang_keys_values()
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for v in values])
    )


def split_words(c: Column | str) -> Column:
    """Words separated by runs of Unicode white space, empty words dropped."""
    parts = F.split(_col(c), f"[{WHITESPACE_CLASS}]+")
    return F.filter(parts, lambda w: w != F.lit(""))


def expand_slang(c: Column | str) -> Column:
    """Replace each word whose upper case is a slang key; join with one space."""
    lookup, known = slang_lookup(), _slang_keys_values()[0]
    words = split_words(c)
    # a long list of literals is a hash set, a map is scanned: few words get as far as the map
    expanded = F.transform(words, lambda w: F.when(F.upper(w).isin(known), lookup[F.upper(w)]).otherwise(w))
    return F.array_join(expanded, " ")


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters."""
    return F.translate(_col(c), PUNCTUATION, "")


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain: tags, URLs, emoticons, slang, punctuation, lower."""
    out = strip_html(c)
    out = strip_url(out)
    out = replace_emoticons(out)
    out = expand_slang(out)
    out = strip_punctuation(out)
    return lowercase(out)


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at every single ASCII white space character.

    Trailing empty tokens are dropped while leading and inner ones stay, so
    '' gives [''] and white space only gives [].  Null is taken as ''.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    trimmed = F.regexp_replace(text, TOKEN_SEPARATOR + r"+\z", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, TOKEN_SEPARATOR, -1))
    )


@lru_cache(maxsize=4)
def english_stop_words(language: str = "english") -> tuple[str, ...]:
    """The standard stop-word list shipped with Spark ML."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def remove_stop_words(tokens: Column | str, language: str = "english") -> Column:
    """Drop tokens equal, ignoring case, to a stop word; keep order and repeats."""
    words = sorted({w.lower() for w in english_stop_words(language)})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points of a string, null counted as 0."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0))
