"""marketmood: social-sentiment and market time-series analytics on Apache Spark.

The package is a set of composable ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  Posts are enriched with hashtags, spam flags and lexicon sentiment, rolled up
into 30-minute buckets by hashtag and company, joined with minute price bars into look-back
feature windows, and used to train and evaluate forecasters on Spark.

Sub-packages:

* ``functions``  scalar column expressions (text, time, numbers, JSON)
* ``sources``    declared schemas and readers for stored posts, ticks, payloads, feeds
* ``operators``  relational building blocks (filters, enrichment, roll-ups, windows, models)
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the ingestion and roll-up jobs
"""

__version__ = "0.1.0"
