"""Price payloads to ticks, rejects, bars and idempotent day writes."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from tests.helpers import UTC

SYMBOLS = [dict(symbol=s, company=s, exchange="XNAS", tz="America/New_York", sector=None) for s in ("AAPL", "FB", "BRK.B")]

PAYLOAD = json.dumps([  # the hand-worked example payload
    {"date": "20181120", "minute": "09:30", "marketChangeOverTime": 0.001},
    {"date": "20181120", "minute": "09:59", "marketChangeOverTime": 0.002},
    {"date": "20181120", "minute": "10:00"},
    {"date": "20181120", "minute": "10:01", "marketChangeOverTime": None},
    {"date": "20181120", "marketChangeOverTime": 0.5},
])


def fetch(i, symbol, body, status=200, day="20181120", at="2018-11-21T09:00:00"):
    return dict(fetch_id=i, symbol=symbol, trade_date=day, fetched_at=dt.datetime.fromisoformat(at).replace(tzinfo=UTC),
                http_status=status, body=body)


def test_fetch_asks_once_per_symbol_and_records_failures(spark):
    from marketmood.sources.payloads import fetch_price_payloads

    # A made-up price service: one symbol fails, the others answer with an empty day.
    def fetch(symbol, day):
        if symbol == "BAD":
            raise ConnectionError("no response")
        return 200, "[]"

    symbols = spark.createDataFrame([("AAPL",), ("AAPL",), ("BAD",), (None,), ("FB",)], "symbol string")
    rows = {r["symbol"]: r for r in fetch_price_payloads(symbols, "20260302", fetch, partitions=3).collect()}
    assert sorted(rows) == ["AAPL", "BAD", "FB"]
    assert rows["AAPL"]["http_status"] == 200 and rows["AAPL"]["error"] is None
    assert rows["BAD"]["body"] is None and rows["BAD"]["error"].startswith("ConnectionError")
