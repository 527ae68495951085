"""Price service: parallel fetches and parsing of minute-price payloads."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmood.operators.joins import spread
from marketmood.session import ship_with_tasks

from marketmood.functions.numeric import finite_or_null, to_double

# fetch(symbol, trade_date) -> (http_status, body)
Fetcher = Callable[[str, str], tuple[int, str | None]]

FETCH_SCHEMA = (
    "symbol string, trade_date string, fetched_at timestamp, http_status int, body string, error string"
)

_NUMERIC_VARIANT = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def fetch_price_payloads(
    symbols: DataFrame, trade_date: str, fetch: Fetcher, partitions: int | None = None
) -> DataFrame:
    """One request per distinct symbol for ``trade_date``, spread over executors.

    ``fetch`` is called inside tasks; any exception it raises is recorded in ``error`` with
    a null body, so one failing symbol never fails the job.  A symbol listed twice is
    fetched once; the de-duplication reuses the partitioning by symbol, so one shuffle.
    """
    n = partitions or max(1, symbols.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for sym in pdf["symbol"]:
                status, body, error = None, None, None
                try:
                    status, body = fetch(sym, trade_date)
                except Exception as exc:  # recorded as a value
                    error = f"{type(exc).__name__}: {exc}"
                out.append((sym, trade_date, _dt.datetime.now(_dt.timezone.utc), status, body, error))
            yield pd.DataFrame(out, columns=["symbol", "trade_date", "fetched_at", "http_status", "body", "error"])

    requests = symbols.select("symbol").filter(F.col("symbol").isNotNull()).repartition(n, "symbol")
    return requests.dropDuplicates(["symbol"]).mapInPandas(run, FETCH_SCHEMA)


def _field(elem: Column, name: str) -> Column:
    return F.try_variant_get(elem, f"$.{name}", "variant")


def string_field(elem: Column, name: str) -> Column:
    """Value of a JSON string field of a variant object; null when absent or not a string."""
    v = _field(elem, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_field(elem: Column, name: str) -> Column:
    """A JSON number, or numeric text, of a variant object as a finite double; else null."""
    v = _field(elem, name)
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", to_double(F.try_variant_get(v, "$", "string")))
        .when(kind.rlike(_NUMERIC_VARIANT), finite_or_null(F.try_variant_get(v, "$", "double")))
    )


def payload_array(body) -> Column:
    """Parsed body when it is a JSON array (truncated or other JSON gives null)."""
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.try_parse_json(b)
    return F.when(F.json_array_length(b).isNotNull() & parsed.isNotNull(), parsed)


def valid_fetch(status="http_status", body="body") -> Column:
    """A fetch that returned HTTP 200 with a JSON-array body."""
    return (F.col(status) == 200) & payload_array(body).isNotNull()


def explode_payload(fetches: DataFrame, keep: list[str] | None = None, parsed: str | None = None) -> DataFrame:
    """One row per element of each fetch body: ``pos``, raw ``date``, ``minute`` and ``change``.

    Only fields that are JSON strings count as date and minute; the change is
    ``marketChangeOverTime`` as a JSON number or numeric text, else null.  ``parsed`` names a
    column already holding :func:`payload_array` of the body, so it is not parsed again.
    """
    keep = keep or ["fetch_id", "symbol"]
    body = F.col(parsed) if parsed else payload_array("body")
    arr = F.try_variant_get(body, "$", "array<variant>")
    rows = spread(fetches).select(*keep, F.posexplode(arr).alias("pos", "_elem"))
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        string_field(F.col("_elem"), "date").alias("date"),
        string_field(F.col("_elem"), "minute").alias("minute"),
        number_field(F.col("_elem"), "marketChangeOverTime").alias("change"),
    )


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """Every valid fetch (HTTP 200 and a JSON array), repeats included, exploded to elements."""
    return explode_payload(payloads.filter(valid_fetch()))


ship_with_tasks(__name__)
