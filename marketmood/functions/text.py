"""String and array functions over post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_hashtags(text) -> Column:
    """Tokens of ``text`` that start with ``#``, split at single U+0020 spaces only.

    Case, punctuation and repeats are kept and a lone ``#`` is a tag; a tag after a newline
    is not split off.  Empty text gives ``[]``, null text gives null.
    """
    return F.filter(F.split(_col(text), " "), lambda t: t.startswith("#"))


def join_tags(tags) -> Column:
    """Stored form of a tag array: tags joined by single spaces (``''`` when none)."""
    return F.array_join(_col(tags), " ")


def split_stored_tags(stored) -> Column:
    """Inverse of :func:`join_tags`: split at single spaces and drop empty pieces."""
    return F.filter(F.split(_col(stored), " "), lambda t: t != "")


def normalize_tags(tags) -> Column:
    """Lower-case every tag of an array."""
    return F.transform(_col(tags), lambda t: F.lower(t))


def text_length(text) -> Column:
    """Length in UTF-16 code units, so an astral emoji such as U+1F600 counts 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / F.lit(2)).cast("bigint")


def only_words(text) -> Column:
    """Space-separated tokens made only of ASCII letters and digits, joined by one space.

    ``\\A...\\z`` anchors make a token with a trailing newline fail, as it should.
    """
    words = F.filter(F.split(_col(text), " "), lambda t: t.rlike(r"\A[A-Za-z0-9]+\z"))
    return F.array_join(words, " ")


def string_or_empty(x) -> Column:
    """A string passes through; null becomes ``''``."""
    return F.coalesce(_col(x).cast("string"), F.lit(""))


def keyword_tokens(text) -> Column:
    """Lower-cased text cut at every character outside ``a-z`` and ``0-9``."""
    return F.filter(F.split(F.lower(_col(text)), "[^a-z0-9]+"), lambda t: t != "")


def split_clock(hhmm) -> tuple[Column, Column]:
    """``'09:31'`` -> (``'09'``, ``'31'``); out-of-range parts are null, never an error."""
    parts = F.split(_col(hhmm), ":")
    return F.get(parts, 0), F.get(parts, 1)


def tick_id(symbol, hour, minute) -> Column:
    """Tick identifier: symbol, hour and minute digits, with no date (``AAPL0930``)."""
    return F.concat(_col(symbol), _col(hour), _col(minute))
