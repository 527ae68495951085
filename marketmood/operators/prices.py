"""Price operators: payload validation, typed ticks, rejects, bars, positions and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.text import split_clock, tick_id
from marketmood.functions.time import parse_day, tick_timestamp, time_bucket
from marketmood.operators.joins import broadcast_if_small, collect_small
from marketmood.sources.payloads import explode_payload, payload_array

# An exchange wall-clock minute, HH:mm.
CLOCK_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d\z"

SYMBOLS_MAX = 100_000


def valid_clock(minute) -> Column:
    m = F.col(minute) if isinstance(minute, str) else minute
    return F.coalesce(m.rlike(CLOCK_PATTERN), F.lit(False))


def valid_day(date) -> Column:
    return parse_day(date).isNotNull()


def _zones(symbols: DataFrame) -> DataFrame:
    return broadcast_if_small(symbols.select("symbol", "tz").dropDuplicates(["symbol"]))


def normalize_ticks(elements: DataFrame, symbols: DataFrame) -> DataFrame:
    """Typed ticks from parsed payload elements with a valid ``HH:mm`` minute and ``yyyyMMdd`` date.

    ``ts`` is the wall-clock minute in the symbol's exchange zone.  A missing change becomes
    0.0 with ``defaulted`` true.  Symbols absent from ``symbols`` are left out.
    """
    ok = elements.filter(valid_clock("minute") & valid_day("date"))
    hh, mm = split_clock(F.col("minute"))
    return ok.join(_zones(symbols), "symbol").select(
        "fetch_id",
        "pos",
        "symbol",
        tick_timestamp("date", hh, mm, F.col("tz")).alias("ts"),
        tick_id("symbol", hh, mm).alias("tick_id"),
        F.coalesce("change", F.lit(0.0)).alias("change"),
        F.col("change").isNull().alias("defaulted"),
    )


def fetch_rejects(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every fetch with its parsed body ``_v`` and first reject ``reason`` (null when accepted).

    Reasons, in order: ``http_status`` (not 200), ``bad_body`` (null or not a JSON array),
    ``unknown_symbol`` (not in ``symbols``).
    """
    known = _zones(symbols).select("symbol", F.lit(True).alias("_known"))
    ok_status = F.col("http_status").isNotNull() & (F.col("http_status") == 200)
    parsed = payloads.withColumn("_v", F.when(ok_status, payload_array("body")))
    reason = (
        F.when(~ok_status, F.lit("http_status"))
        .when(F.col("_v").isNull(), F.lit("bad_body"))
        .when(F.col("_known").isNull(), F.lit("unknown_symbol"))
    )
    return parsed.join(known, "symbol", "left").withColumn("reason", reason)


def payload_rejects(payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quarantine list of fetches and elements that cannot become ticks, with the reason.

    A fetch is rejected once, for its first reason; elements of accepted fetches are rejected
    for ``no_minute`` (absent or not ``HH:mm``), else ``no_date`` (absent or not ``yyyyMMdd``).
    """
    tagged = fetch_rejects(payloads, symbols)
    bad_fetch = tagged.filter(F.col("reason").isNotNull()).select(
        "fetch_id", F.lit(None).cast("int").alias("pos"), "symbol", "reason"
    )
    elements = explode_payload(tagged.filter(F.col("reason").isNull()), parsed="_v")
    return bad_fetch.unionByName(element_rejects(elements))


def element_rejects(elements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Elements without an ``HH:mm`` minute (``no_minute``), else without a day (``no_date``)."""
    elem_reason = F.when(~valid_clock("minute"), F.lit("no_minute")).when(~valid_day("date"), F.lit("no_date"))
    return elements.select("fetch_id", "pos", "symbol", elem_reason.alias("reason"), *keep).filter(
        F.col("reason").isNotNull()
    )


def ingest_day(payloads: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ticks of the latest accepted fetch per symbol and day, and the rejects, from one parse.

    Each body is parsed once, into a persisted row per fetch with its verdict; the latest fetch,
    its ticks and the rejects all come from there.  Ticks and rejects carry the trade ``date``.
    Also returns the persisted rows, which the caller unpersists when both are written.
    """
    parsed = fetch_rejects(payloads, symbols).drop("body").persist()
    bad_fetch = parsed.filter(F.col("reason").isNotNull()).select(
        "fetch_id", F.lit(None).cast("int").alias("pos"), "symbol", "reason", "trade_date"
    )
    accepted = parsed.filter(F.col("reason").isNull())
    elements = explode_payload(accepted, keep=["fetch_id", "symbol", "trade_date"], parsed="_v")
    latest = accepted.groupBy("symbol", "trade_date").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    ).select("fetch_id")
    ticks = ticks_from_elements(elements.join(latest, "fetch_id"), symbols)
    rejects = bad_fetch.unionByName(element_rejects(elements, ["trade_date"]))
    return ticks, rejects.withColumn("date", parse_day("trade_date")).drop("trade_date"), parsed


def ticks_from_elements(elements: DataFrame, symbols: DataFrame) -> DataFrame:
    """Typed ticks of parsed elements that carry ``trade_date``; the tick ``date`` is the trade date."""
    ok = elements.filter(valid_clock("minute") & valid_day("date")).join(_zones(symbols), "symbol")
    hh, mm = split_clock(F.col("minute"))
    return ok.select(
        "fetch_id",
        "pos",
        "symbol",
        tick_timestamp("date", hh, mm, F.col("tz")).alias("ts"),
        parse_day("trade_date").alias("date"),
        tick_id("symbol", hh, mm).alias("tick_id"),
        F.coalesce("change", F.lit(0.0)).alias("change"),
        F.col("change").isNull().alias("defaulted"),
    )


def price_bars(ticks: DataFrame, minutes: int = 30) -> DataFrame:
    """Plain sum of change, and tick count, per symbol and bucket (ticks with an instant)."""
    return (
        ticks.filter(F.col("ts").isNotNull())
        .groupBy("symbol", time_bucket("ts", minutes).alias("bucket"))
        .agg(
            F.sum("change").alias("change"),
            F.count(F.lit(1)).alias("n_ticks"),
        )
    )


def price_moves(ticks: DataFrame, minutes: int = 30) -> DataFrame:
    """What each symbol's price did in each bucket, from changes that count since the day's open.

    ``level`` is the change at the bucket's latest minute; of several ticks for it, the one with
    the greatest ``doc_id`` counts.  ``move`` is the step from the day's previous bucket with a
    tick, so a day's moves add up to its last level, and a day that was stored twice moves once.
    """
    newest = F.max_by(F.struct("change", "date"), F.struct("ts", "doc_id"))
    levels = (ticks.filter(F.col("ts").isNotNull()).groupBy("symbol", time_bucket("ts", minutes).alias("bucket"))
              .agg(newest.alias("t")).select("symbol", "t.date", "bucket", F.col("t.change").alias("level")))
    before = F.lag("level", 1, 0.0).over(Window.partitionBy("symbol", "date").orderBy("bucket"))
    return levels.withColumn("move", F.col("level") - before)


def price_coverage(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """How complete the ticks are, for each symbol and each day on which any symbol has one.

    Takes ticks with a flag ``no_value``.  The minutes that any symbol has that day are
    ``expected``, so holidays and short sessions need no calendar.
    """
    minutes = (ticks.filter(F.col("ts").isNotNull()).groupBy("symbol", "date", "ts")
               .agg(F.count("*").alias("n"), F.count_if("no_value").alias("no_value")).checkpoint())
    days = minutes.groupBy("date").agg(F.count_distinct("ts").alias("expected"))
    own = minutes.groupBy("symbol", "date").agg(
        F.count("*").alias("present"), F.sum("n").alias("n"), F.sum("no_value").alias("no_value"))
    calendar = [r["date"] for r in days.select("date").collect()]  # one entry per trading day
    every = symbols.select("symbol").distinct().withColumn("date", F.explode(F.lit(calendar).cast("array<date>")))
    count = lambda c: F.coalesce(c, F.lit(0))
    return every.join(days, "date").join(own, ["symbol", "date"], "left").select(
        "symbol", "date", "expected", count("present").alias("present"), (F.col("expected") - count("present")).alias("missing"),
        count(F.col("n") - F.col("present")).alias("repeated"), count("no_value").alias("no_value"))


def order_series(df: DataFrame, keys: Sequence[str], time: str = "bucket") -> DataFrame:
    """Add ``position``: the 0-based time rank of each row within its key's series."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def series_positions(bars: DataFrame) -> DataFrame:
    """0-based time rank of each bucket within its symbol's series.

    The window is partitioned by symbol; one symbol's series has at most one row per bucket,
    so a partition stays small however many ticks the symbol has.
    """
    return order_series(bars, ["symbol"]).select("symbol", "bucket", "position", "change")


def distinct_axes(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct symbols and the distinct buckets of a bar table."""
    return bars.select("symbol").distinct(), bars.select("bucket").distinct()


def bar_symbols(bars: DataFrame) -> list[str]:
    """Distinct symbols of a bar table in ascending binary order (a bounded list)."""
    rows = collect_small(bars.select("symbol").distinct(), SYMBOLS_MAX, "symbol list")
    return sorted((r["symbol"] for r in rows if r["symbol"] is not None), key=lambda s: s.encode("utf-8"))


def pivot_symbols(bars: DataFrame, symbols: Sequence[str], value: str = "change") -> DataFrame:
    """Long bars -> one row per bucket and one column per symbol; a missing bar is null.

    Passing the symbol list fixes the column order and saves the job that would find it.
    """
    return bars.groupBy("bucket").pivot("symbol", list(symbols)).agg(F.first(value))
