"""Stored all-text tick documents -> typed ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood import schemas
from marketmood.functions.numeric import to_double
from marketmood.functions.time import parse_day, tick_timestamp
from marketmood.operators.joins import broadcast_if_small


def scan_tick_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of stored ticks in the all-text layout."""
    return spark.read.format(fmt).schema(schemas.TICK_DOC).load(path)


def scan_ticks(spark: SparkSession, path: str, symbols: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Full scan of stored ticks straight into typed ticks."""
    return load_ticks(scan_tick_docs(spark, path, fmt), symbols)


def source_had_none(change="market_change_over_time") -> Column:
    """True where the stored change is the text ``0``, which stands for a value that the source lacked."""
    return F.coalesce(F.col(change) == "0", F.lit(False))


def load_ticks(tick_docs: DataFrame, symbols: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ticks with exchange-time instants and numeric changes.

    ``ts`` reads date, hour and minute as wall-clock time in the symbol's exchange zone and is
    null when a part does not parse or the symbol is unknown.  A change that is not a finite
    number (the text ``null``, say) becomes 0.0 with ``defaulted`` true; the text ``0`` is a
    real zero.  Columns named in ``keep`` are carried along unchanged.
    """
    zones = broadcast_if_small(symbols.select(F.col("symbol").alias("_sym"), F.col("tz").alias("_tz")))
    change = to_double("market_change_over_time")
    return (
        tick_docs.join(zones, tick_docs["ticker_scrape_symbol"] == F.col("_sym"), "left")
        .select(
            "doc_id",
            F.col("ticker_scrap_id").alias("tick_id"),
            F.col("ticker_scrape_symbol").alias("symbol"),
            tick_timestamp("date", "hour", "minute", F.col("_tz")).alias("ts"),
            parse_day("date").alias("date"),
            F.coalesce(change, F.lit(0.0)).alias("change"),
            change.isNull().alias("defaulted"),
            *keep,
        )
    )
