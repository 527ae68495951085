"""The daily run: ingest what is new, then forecast from the tables that ingestion wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.functions.time import utc_date
from marketmood.operators import features as fx
from marketmood.operators import prices as pr
from marketmood.operators.forecast import LSTMForecaster
from marketmood.operators.statuses import flag_spam, post_spam_rules
from marketmood.plans import analysis, streams
from marketmood.plans.common import posts, table
from marketmood.plans.prices import current_ticks, valid_days
from marketmood.session import checkpoint_root, fresh_dir, table_path, use_utc
from marketmood.streaming import jobs


def start_post_table(spark: SparkSession, root: str, out: str) -> None:
    """Begin the post table with the stored posts, unless it has begun."""
    target = jobs.post_table(spark, out)
    if target.layout.current() is None:
        stored = flag_spam(post_spam_rules(posts(spark, root))).withColumns({
            "lang": F.lit(None).cast("string"), "date": utc_date("created_at"), "batch_id": F.lit(-1).cast("bigint")})
        target.start(stored.select(target.schema.names))


def ingest_new(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Ingest new statuses and price fetches into the tables under ``out``; returns both tables.

    The post table has the stored posts and every kept status, each delivery once, however often
    this runs.  The tick table has the stored ticks, with each fetched day replaced.
    """
    post_folder, ingest = streams.ingestion(spark, root, table_path(root, "statuses"), f"{out}/posts")
    start_post_table(spark, root, post_folder)
    ingest()
    return jobs.post_table(spark, post_folder).read(), current_ticks(spark, root, f"{out}/prices")


def daily_forecast_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast FB's change in every half hour of the newly fetched days, from earlier samples only.

    New days begin with the first trade date that has a valid fetch.  Running again into the same
    ``out`` leaves the tables as they are.  Returns ``bucket``, ``position``, ``features``,
    ``actual`` and ``prediction``, which is null when there are no earlier samples.
    """
    use_utc(spark)
    checkpoint_root(spark)
    all_posts, ticks = ingest_new(spark, root, out or fresh_dir(spark, "daily"))
    bars = pr.price_bars(ticks).checkpoint()
    matrix, columns = analysis.feature_matrix(spark, root, (bars, pr.bar_symbols(bars)), posts=all_posts)
    samples = fx.lookback_windows(matrix, columns, analysis.TARGET, analysis.LOOKBACK, analysis.GAP).checkpoint()
    first_day = valid_days(table(spark, root, "price_payloads")).agg(F.min("date")).first()[0]
    is_new = utc_date("bucket") >= F.lit(first_day).cast("date")
    earlier, new = samples.filter(~is_new), samples.filter(is_new)
    fixed = new.select("bucket", "position", "features", F.col("label").alias("actual"))
    if earlier.isEmpty():
        return fixed.withColumn("prediction", F.lit(None).cast("double"))
    predicted = LSTMForecaster(seed=analysis.SEED).fit(earlier).transform(new, keep=("position",))
    return fixed.join(predicted.select("position", "prediction"), "position").select(*fixed.columns, "prediction")
