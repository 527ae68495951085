"""Analysis job: does company sentiment improve a forecast of FB's next 30-minute change?

Two feature sets are built from the stored posts and ticks:

* ``prices``: the symbol pivot of 30-minute price bars, gaps set to 0.0, every bucket;
* ``prices_sentiment``: company sentiment series (Apple, Amazon, Facebook) fully outer-joined
  with the pivot on bucket, sentiment gaps imputed with each series' mean of bucket means,
  kept where the WFC anchor has a price, and price gaps set to 0.0.

Each set becomes look-back samples (11 past rows, skipping the row before the label),
split chronologically 90/10, and a forecaster trained on the training part only.
Filling Apple's series with Facebook's extra buckets before the join is implied by the
imputation: those buckets get Apple's mean either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.text import join_tags
from marketmood.operators import entities as ent
from marketmood.operators import features as fx
from marketmood.operators import prices as pr
from marketmood.operators.forecast import LSTMForecaster, predict_linear, train_linear_forecaster
from marketmood.plans.posts import entity_sentiment
from marketmood.plans.common import aliases_cte as _aliases_cte
from marketmood.plans.common import table, ticks
from marketmood.plans.prices import _TICKS_CTE, price_moves
from marketmood.sources.posts import load_posts

TARGET = "FB"
ANCHOR = "WFC"
LOOKBACK = 12
GAP = 1
# Company sentiment columns, in feature order, when the alias table has them.
SENTIMENT_ENTITIES = ("Apple", "Amazon", "Facebook")
SEED = 7


def _entities(aliases: dict[str, list[str]]) -> list[str]:
    known = list(aliases.keys())
    first = [e for e in SENTIMENT_ENTITIES if e in known]
    return first + sorted(e for e in known if e not in first)


def _bars(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Price bars, materialised once (one row per symbol and bucket), and their symbol list."""
    bars = pr.price_bars(ticks(spark, root)).checkpoint()
    return bars, pr.bar_symbols(bars)


def symbol_matrix(spark: SparkSession, root: str, bars=None) -> tuple[DataFrame, list[str]]:
    """Wide price matrix (one column per symbol, gaps null) and its ascending symbol list."""
    bars, symbols = bars or _bars(spark, root)
    return pr.pivot_symbols(bars, symbols), symbols


def price_matrix(spark: SparkSession, root: str, bars=None) -> tuple[DataFrame, list[str]]:
    """Positioned price-only matrix: every bucket, gaps 0.0."""
    wide, symbols = symbol_matrix(spark, root, bars)
    return fx.number_rows(fx.fill_gaps(wide, symbols).checkpoint()), symbols


def sentiment_columns(entities: list[str]) -> list[str]:
    return [f"{e}_sentiment" for e in entities]


def feature_matrix(spark: SparkSession, root: str, bars=None, fit_before=None, posts=None) -> tuple[DataFrame, list[str]]:
    """Positioned matrix of imputed company sentiments then symbols, on WFC-observed buckets.

    Sentiment gaps get each company's mean of bucket means over all buckets, which lets the
    test period inform the fill; pass ``fit_before`` (an instant) to take the means only from
    earlier buckets.  ``posts`` takes typed posts in place of the stored documents.
    """
    aliases = ent.alias_table(table(spark, root, "company_aliases"))
    entities = _entities(aliases)
    if posts is None:
        posts = load_posts(table(spark, root, "post_docs"))
    series = (
        ent.entity_sentiment(ent.tag_entities(posts, aliases, join_tags(F.col("hashtags"))))
        .select("entity", "bucket", "mean_sentiment")
        .checkpoint()
    )
    scols = sentiment_columns(entities)
    fit = series if fit_before is None else series.filter(F.col("bucket") < F.lit(fit_before))
    found = {r["entity"]: r["m"] for r in fit.groupBy("entity").agg(F.avg("mean_sentiment").alias("m")).collect()}
    means = {c: found.get(e) for c, e in zip(scols, entities)}
    wide_sent = series.groupBy("bucket").pivot("entity", entities).agg(F.first("mean_sentiment"))
    wide_sent = wide_sent.select("bucket", *[F.col(f"`{e}`").alias(c) for e, c in zip(entities, scols)])
    prices, symbols = symbol_matrix(spark, root, bars)
    joined = fx.align_series(wide_sent, prices)
    observed = fx.keep_observed(fx.impute_with_means(joined, means), ANCHOR)
    ordered = fx.select_features(observed, scols, symbols).checkpoint()
    return fx.number_rows(ordered), scols + symbols


def _samples(kind: str, spark: SparkSession, root: str, bars=None) -> DataFrame:
    if kind == "prices":
        matrix, cols = price_matrix(spark, root, bars)
    else:
        matrix, cols = feature_matrix(spark, root, bars)
    return fx.lookback_windows(matrix, cols, TARGET, LOOKBACK, GAP)


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Look-back samples from the sentiment feature matrix with the FB label."""
    return _samples("prices_sentiment", spark, root)


def price_lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Look-back samples from prices alone over every price bucket, with the FB label."""
    return _samples("prices", spark, root)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment look-back samples split in time order: first 90% train, rest test."""
    return fx.chronological_split(lookback_windows(spark, root)).select("bucket", "position", "split")


def _split(kind: str, spark: SparkSession, root: str, bars=None) -> DataFrame:
    return fx.chronological_split(_samples(kind, spark, root, bars).checkpoint())


def naive_baseline_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute test label per feature set: the error of always predicting no change."""
    parts = []
    bars = _bars(spark, root)
    for kind in ("prices", "prices_sentiment"):
        test = _split(kind, spark, root, bars).filter(F.col("split") == "test")
        parts.append(fx.mean_abs_target(test).select(F.lit(kind).alias("feature_set"), "n_test", "mean_abs_target"))
    return parts[0].unionByName(parts[1])


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise errors of a last-value persistence forecast on the sentiment test samples."""
    _, cols = feature_matrix(spark, root)
    fb = cols.index(TARGET)
    test = _split("prices_sentiment", spark, root).filter(F.col("split") == "test")
    pairs = test.select(
        F.col("label").alias("actual"),
        F.element_at(F.element_at("features", -1), fb + 1).alias("prediction"),
    )
    return fx.forecast_error_metrics(pairs)


def _fit(kind: str, spark: SparkSession, root: str, seed: int = SEED, bars=None):
    split = _split(kind, spark, root, bars)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    est = LSTMForecaster(seed=seed)
    model = est.fit(train)
    return est, model, train, test


def forecaster_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the LSTM forecaster on the sentiment training samples; per-epoch training loss."""
    est, _, _, _ = _fit("prices_sentiment", spark, root)
    return spark.createDataFrame(est.history, "epoch int, n_train long, mse double")


def forecaster_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted FB change for every sentiment test sample."""
    _, model, _, test = _fit("prices_sentiment", spark, root)
    return model.transform(test).select(
        "bucket", "position", "actual", "prediction"
    )


def _report(kind: str, spark: SparkSession, root: str, bars=None) -> DataFrame:
    est, model, _, test = _fit(kind, spark, root, bars=bars)
    n_train = est.history[-1][1] if est.history else 0
    e = F.col("actual") - F.col("prediction")
    return model.transform(test).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs("actual")).alias("mean_abs_target"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
    ).select(
        F.lit(kind).alias("feature_set"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        "mean_abs_target",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
    )


def price_only_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out errors of the forecaster trained on price history alone."""
    return _report("prices", spark, root)


def compare_feature_sets(spark: SparkSession, root: str, sets=("prices", "prices_sentiment")) -> DataFrame:
    """Windows, split, training and hold-out errors for each feature set, one row per set."""
    bars = _bars(spark, root)
    rows = [_report(kind, spark, root, bars) for kind in sets]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def sentiment_forecast_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out errors with prices alone and with prices plus company sentiment."""
    return compare_feature_sets(spark, root)


LAGS = range(-LOOKBACK, LOOKBACK + 1)


def sentiment_price_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Does a company's sentiment move before its price?  Their correlation at delays of up to six hours."""
    series = entity_sentiment(spark, root).select("entity", "bucket", F.col("mean_sentiment").alias("value"))
    pairs = table(spark, root, "company_aliases").select("entity", "symbol").distinct()
    return fx.lagged_correlation(series, price_moves(spark, root), pairs, LAGS)


# --------------------------------------------------------------------------- DuckDB SQL


_BARS_CTE = _TICKS_CTE + """,
bars AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS bucket,
         CAST(sum(CAST(change AS DECIMAL(38, 12))) AS DOUBLE) AS change
  FROM typed_ticks WHERE ts IS NOT NULL GROUP BY ALL
),
syms AS (SELECT DISTINCT symbol FROM bars)"""

_PRICE_SAMPLES_CTE = _BARS_CTE + """,
pbuckets AS (SELECT DISTINCT bucket FROM bars),
pgrid AS (
  SELECT b.bucket, s.symbol, coalesce(x.change, 0.0) AS v
  FROM pbuckets b CROSS JOIN syms s LEFT JOIN bars x ON x.bucket = b.bucket AND x.symbol = s.symbol
),
prow AS (SELECT bucket, list(v ORDER BY symbol) AS r, max(CASE WHEN symbol = 'FB' THEN v END) AS fb FROM pgrid GROUP BY bucket),
ppos AS (SELECT *, row_number() OVER (ORDER BY bucket) - 1 AS p FROM prow),
samples AS (
  SELECT m.bucket, CAST(m.p AS INTEGER) AS position, list(w.r ORDER BY w.p) AS features, m.fb AS label
  FROM ppos m JOIN ppos w ON w.p BETWEEN m.p - 12 AND m.p - 2
  WHERE m.p >= 12 GROUP BY m.bucket, m.p, m.fb
)"""

_SENTIMENT_SAMPLES_CTE = (
    _aliases_cte() + "," + _TICKS_CTE + """,
bars AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS bucket,
         CAST(sum(CAST(change AS DECIMAL(38, 12))) AS DOUBLE) AS change
  FROM typed_ticks WHERE ts IS NOT NULL GROUP BY ALL
),
syms AS (SELECT DISTINCT symbol FROM bars),
series AS (
  SELECT entity, to_timestamp(floor(epoch(created_at) / 1800) * 1800) AS bucket, avg(sentiment) AS m
  FROM tagged GROUP BY ALL
),
ents AS (
  SELECT entity, CASE entity WHEN 'Apple' THEN '0' WHEN 'Amazon' THEN '1' WHEN 'Facebook' THEN '2'
                             ELSE '3' || entity END AS k
  FROM (SELECT DISTINCT entity FROM company_aliases)
),
means AS (SELECT entity, avg(m) AS mm FROM series GROUP BY entity),
allb AS (SELECT bucket FROM series UNION SELECT bucket FROM bars),
observed AS (SELECT DISTINCT bucket FROM bars WHERE symbol = 'WFC'),
sgrid AS (
  SELECT o.bucket, e.k, coalesce(x.m, mm.mm) AS v
  FROM observed o CROSS JOIN ents e
  LEFT JOIN series x ON x.bucket = o.bucket AND x.entity = e.entity
  LEFT JOIN means mm ON mm.entity = e.entity
),
pgrid AS (
  SELECT o.bucket, s.symbol, coalesce(x.change, 0.0) AS v
  FROM observed o CROSS JOIN syms s LEFT JOIN bars x ON x.bucket = o.bucket AND x.symbol = s.symbol
),
srow AS (SELECT bucket, list(v ORDER BY k) AS r FROM sgrid GROUP BY bucket),
prow AS (SELECT bucket, list(v ORDER BY symbol) AS r, max(CASE WHEN symbol = 'FB' THEN v END) AS fb FROM pgrid GROUP BY bucket),
mrow AS (SELECT p.bucket, list_concat(s.r, p.r) AS r, p.fb FROM prow p JOIN srow s ON s.bucket = p.bucket),
ppos AS (SELECT *, row_number() OVER (ORDER BY bucket) - 1 AS p FROM mrow),
samples AS (
  SELECT m.bucket, CAST(m.p AS INTEGER) AS position, list(w.r ORDER BY w.p) AS features, m.fb AS label
  FROM ppos m JOIN ppos w ON w.p BETWEEN m.p - 12 AND m.p - 2
  WHERE m.p >= 12 GROUP BY m.bucket, m.p, m.fb
)"""
)

_SPLIT = """,
split AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY position) <= round_even(0.9 * count(*) OVER (), 0)
                 THEN 'train' ELSE 'test' END AS split
  FROM samples
)"""

PRICE_LOOKBACK_WINDOWS_SQL = "WITH" + _PRICE_SAMPLES_CTE + """
SELECT bucket, position, features, label FROM samples"""

LOOKBACK_WINDOWS_SQL = "WITH" + _SENTIMENT_SAMPLES_CTE + """
SELECT bucket, position, features, label FROM samples"""

CHRONOLOGICAL_SPLIT_SQL = "WITH" + _SENTIMENT_SAMPLES_CTE + _SPLIT + """
SELECT bucket, position, split FROM split"""

NAIVE_BASELINE_ERROR_SQL = """
WITH ps AS (""" + ("WITH" + _PRICE_SAMPLES_CTE + _SPLIT + " SELECT * FROM split") + """),
ss AS (""" + ("WITH" + _SENTIMENT_SAMPLES_CTE + _SPLIT + " SELECT * FROM split") + """)
SELECT 'prices' AS feature_set, count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(abs(label)) FILTER (WHERE split = 'test') AS mean_abs_target FROM ps
UNION ALL
SELECT 'prices_sentiment', count(*) FILTER (WHERE split = 'test'),
       avg(abs(label)) FILTER (WHERE split = 'test') FROM ss"""

FORECAST_ERRORS_SQL = "WITH" + _SENTIMENT_SAMPLES_CTE + _SPLIT + """,
fbi AS (SELECT (SELECT count(*) FROM ents) + (SELECT count(*) FROM syms WHERE symbol < 'FB') + 1 AS i),
pairs AS (SELECT label AS actual, features[-1][(SELECT i FROM fbi)] AS prediction FROM split WHERE split = 'test')
SELECT count(*) AS n, avg(abs(actual - prediction)) AS mae, avg((actual - prediction) ^ 2) AS mse,
       sqrt(avg((actual - prediction) ^ 2)) AS rmse
FROM pairs"""


def symbol_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide price matrix: one row per 30-minute bucket, one column per symbol (gaps null)."""
    return symbol_matrix(spark, root)[0]


SYMBOL_PIVOT_SQL = "WITH" + _TICKS_CTE + """,
bars AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS bucket,
         CAST(sum(CAST(change AS DECIMAL(38, 12))) AS DOUBLE) AS change
  FROM typed_ticks WHERE ts IS NOT NULL GROUP BY ALL
)
PIVOT bars ON symbol USING first(change) GROUP BY bucket"""


def sentiment_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Positioned feature matrix: imputed company sentiments then symbols, WFC-observed buckets."""
    return feature_matrix(spark, root)[0]


def _linear_report(kind: str, spark: SparkSession, root: str, bars) -> DataFrame:
    split = _split(kind, spark, root, bars)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = train_linear_forecaster(train)
    e = F.col("actual") - F.col("prediction")
    return predict_linear(model, test).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs("actual")).alias("mean_abs_target"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
    ).select(
        F.lit(kind).alias("feature_set"),
        F.lit(train.count()).cast("bigint").alias("n_train"),
        "n_test", "mean_abs_target", "mae", "mse", F.sqrt("mse").alias("rmse"),
    )


def linear_forecast_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The same two feature sets and split, scored with an MLlib least-squares baseline.

    Separates what the features carry from what the recurrent model adds.
    """
    bars = _bars(spark, root)
    return _linear_report("prices", spark, root, bars).unionByName(
        _linear_report("prices_sentiment", spark, root, bars)
    )
