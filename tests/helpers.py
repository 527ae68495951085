"""Small builders for test tables written as Parquet into a temporary table folder.

All users, posts and texts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from marketmood import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """ISO text -> aware UTC datetime."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def user(**kw):
    base = dict(id=1, name="n", screen_name="s", description="a long enough description here",
                lang="en", location=None, verified=False, created_at=ts("2020-01-01T00:00:00"),
                followers=500, friends=100, favourites=3, statuses=500)
    base.update(kw)
    return base


def status(id, text, created="2026-03-02T15:10:00", received=None, lang="en", geo=None, **user_kw):
    return dict(id=id, created_at=ts(created), received_at=ts(received or created), lang=lang, text=text,
                geo=geo, user=user(**user_kw))


def post_doc(doc_id, tweet_id, text="t", hashtags="", created="2026-03-02T09:10:00.000-0600",
             sentiment="2.0", user_id=1, date=None, **kw):
    row = {f.name: None for f in schemas.POST_DOC.fields}
    row.update(doc_id=doc_id, tweet_id=tweet_id, user_id=user_id, text=text, hashtags=hashtags,
               status_created_at=created, date=date or created, sentiment=sentiment,
               user_created="2020-01-01T00:00:00.000-0600", text_length=len(text), geo_latitude="",
               geo_longitude="", user_followers_ratio=1.0)
    row.update(kw)
    return row


def write_tables(spark, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write each list of rows with its declared schema as ``<root>/<name>.parquet``."""
    from marketmood.plans.common import SCHEMAS

    root = root or tempfile.mkdtemp(prefix="mm-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


LEXICON = [  # the small test lexicon: word, weight, negator
    ("love", 2, False), ("great", 1, False), ("good", 1, False), ("win", 1, False),
    ("weak", -1, False), ("awful", -2, False), ("terrible", -2, False),
    ("not", 0, True), ("no", 0, True), ("never", 0, True),
]


def lexicon_rows():
    return [dict(word=w, weight=v, negator=n) for w, v, n in LEXICON]
