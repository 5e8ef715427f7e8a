"""Stream metrics over the feed: report cut-off, late sales, poll slots, heavy hitters.

A sale's arrival is the earliest ``polled_at`` that delivered it; its day's
report closes at 09:00 UTC the next day.  A sale counts for its day only if a
delivery arrived before that cut-off, so the streaming count keeps just the
on-time deliveries.

Streams count every sale once, however often and however late the feed
resends it.  Each micro-batch first collapses repeats of a sale with a
partial aggregate (so a sale resent millions of times is reduced inside
every map task, never gathered in one), then drops the sales already counted
by earlier micro-batches with an anti-join against a stored table of counted
sale ids.  That table is partitioned by the hour of the sale time, and only
the hours present in the micro-batch are listed and read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.operators.filters import present_values
from tunestack.operators.load import fixed
from tunestack.sources.warehouse import missing

CUTOFF_HOURS = 9
HEAVY_HITTER_COUNTERS = 199  # error <= N / (counters + 1) = 0.5% of N


def cutoff(at: str = "at") -> F.Column:
    """09:00 UTC on the day after the sale."""
    return (F.date_add(F.to_date(at), 1).cast("timestamp")
            + F.make_dt_interval(F.lit(0), F.lit(CUTOFF_HOURS)))


def first_arrivals(clean: DataFrame) -> DataFrame:
    """(sale_id, day, cents, arrived) per distinct sale: earliest delivery."""
    return (clean.groupBy("sale_id")
            .agg(F.min("polled_at").alias("arrived"), F.first("at").alias("at"),
                 F.first("cents").alias("cents"))
            .select("sale_id", F.to_date("at").alias("day"), "at", "cents", "arrived"))


def _all_days(days: DataFrame) -> DataFrame:
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))


def late_sales_missed(clean: DataFrame) -> DataFrame:
    """Per day: distinct sales (and income) whose first arrival missed the cut-off."""
    arr = first_arrivals(clean)
    late = (arr.where(F.col("arrived") >= cutoff("at")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("c")))
    return (_all_days(arr.select("day")).join(late, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("late_sales"),
                    (F.coalesce("c", F.lit(0)).cast("double") / 100.0).alias("late_income")))


def on_time_metrics_batch(clean: DataFrame) -> DataFrame:
    """Batch form of the daily metrics (the stream must equal it)."""
    arr = first_arrivals(clean)
    on_time = (arr.where(F.col("arrived") < cutoff("at")).groupBy("day")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("c")))
    return _fill_days(_all_days(arr.select("day")), on_time)


def _fill_days(days: DataFrame, counts: DataFrame) -> DataFrame:
    return (days.join(counts, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).cast("long").alias("items_sold"),
                    (F.coalesce("c", F.lit(0)).cast("double") / 100.0).alias("income")))


_COUNTED = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("sale_id", T.LongType()),
    T.StructField("hour_slot", T.LongType()),
])


def hour_slot(at: str = "at") -> F.Column:
    """Hours since 1970-01-01 00:00 UTC of the sale time (0 without one)."""
    return F.coalesce(F.floor(F.unix_seconds(F.col(at)) / 3600), F.lit(0)).cast("long")


def new_sales(batch: DataFrame, batch_id: int, counted_dir: str, columns: list[str]
              ) -> DataFrame:
    """One row per sale of ``batch`` that no earlier micro-batch counted.

    ``batch`` must carry ``sale_id`` and ``at`` (the sale time).  Repeats of a
    sale collapse in a partial aggregate before any shuffle.  Counted ids are
    stored by the hour of the sale time, a function of the sale itself, and a
    micro-batch lists and reads only the hours its own sales fall in.  The
    result is checkpointed and its ids are appended to ``counted_dir`` under
    ``batch_id``; a retried micro-batch ignores rows of its own earlier
    attempt, so it finds the same new sales again.
    """
    spark = batch.sparkSession
    sales = fixed(batch.groupBy("sale_id")
                  .agg(*[F.first(c, ignorenulls=True).alias(c)
                         for c in columns if c != "sale_id"])
                  .withColumn("hour_slot", hour_slot()))
    try:
        counted = (spark.read.schema(_COUNTED).parquet(counted_dir)
                   .where(present_values(sales, "hour_slot"))
                   .where(F.col("batch_id") < batch_id)
                   .select("hour_slot", "sale_id"))
        new = fixed(sales.join(counted, ["hour_slot", "sale_id"], "left_anti"))
    except AnalysisException as error:
        if not missing(error):
            raise
        new = sales  # nothing counted yet
    (new.select(F.lit(batch_id).cast("long").alias("batch_id"), "sale_id", "hour_slot")
     .write.mode("append").partitionBy("hour_slot").parquet(counted_dir))
    return new


_INCREMENTS = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()), T.StructField("c", T.LongType()),
    T.StructField("seen", T.BooleanType()),
])


def run_daily_metrics_stream(clean_stream: DataFrame, state_dir: str, checkpoint_dir: str,
                             available_now: bool = True):
    """Start the streaming daily metrics; per micro-batch it appends per-day
    increments of on-time sales not counted before, plus the sale days seen.
    A retried micro-batch rewrites identical increments under the same batch
    id, which :func:`read_daily_metrics` counts once."""

    def increments(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(F.col("polled_at") < cutoff("at"))
        new = new_sales(on_time, batch_id, f"{state_dir}/counted", ["at", "cents"])
        inc = (new.groupBy(F.to_date("at").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("c"))
               .select(F.lit(batch_id).cast("long").alias("batch_id"), "day", "n", "c",
                       F.lit(False).alias("seen")))
        seen = (batch.select(F.to_date("at").alias("day")).distinct()
                .select(F.lit(batch_id).cast("long").alias("batch_id"), "day",
                        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("c"),
                        F.lit(True).alias("seen")))
        inc.unionByName(seen).write.mode("append").parquet(f"{state_dir}/increments")

    w = (clean_stream.select("sale_id", "at", "cents", "polled_at").writeStream
         .foreachBatch(increments).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def read_daily_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    inc = spark.read.schema(_INCREMENTS).parquet(f"{state_dir}/increments").distinct()
    counts = (inc.where(~F.col("seen")).groupBy("day")
              .agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    return _fill_days(_all_days(inc.select("day")), counts)


def poll_windows(records: DataFrame) -> DataFrame:
    """Distinct sales per five-minute UTC slot of their sale time."""
    distinct = records.where(F.col("at").isNotNull()).dropDuplicates(["sale_id"])
    return (distinct.groupBy(F.window("at", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("sales"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sales"))


# -- heavy hitters -----------------------------------------------------------------

_SUMMARY = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("est", T.LongType()),
])
_COMMITS = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("n_total", T.LongType()),
])


def _latest_commit(spark: SparkSession, state_dir: str, before: int | None = None):
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{state_dir}/commits")
    except AnalysisException as error:
        if not missing(error):
            raise
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    rows = commits.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return rows[0] if rows else None


def merge_summary(summary: DataFrame, batch_counts: DataFrame, counters: int) -> DataFrame:
    """Misra-Gries merge: add counters, subtract the (counters+1)-th largest, keep positives.

    Both inputs hold at most ``counters`` rows after the batch is reduced the same
    way, so the merge never exceeds 2 x counters rows.
    """
    merged = (summary.unionByName(batch_counts).groupBy("artist")
              .agg(F.sum("est").alias("est")))
    kth = merged.orderBy(F.col("est").desc()).offset(counters).limit(1).collect()
    cut = int(kth[0].est) if kth else 0
    return merged.select("artist", (F.col("est") - F.lit(cut)).alias("est")).where(
        F.col("est") > 0)


def run_heavy_hitters_stream(records_stream: DataFrame, state_dir: str, checkpoint_dir: str,
                             counters: int = HEAVY_HITTER_COUNTERS, available_now: bool = True):
    """Maintain a Misra-Gries summary of artists over distinct streamed sales.

    Per micro-batch the sales not counted before are found (:func:`new_sales`),
    their exact artist counts are computed in Spark and reduced to a summary
    of at most ``counters`` rows, merged with the previous summary, and
    committed under the batch id (a retried batch recomputes the same summary
    from the commit before it).
    """
    named = (records_stream.where(F.col("artist").isNotNull())
             .select("sale_id", "at", F.lower("artist").alias("artist")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_commit(spark, state_dir, before=batch_id)
        if prev is None:
            summary, n_total = spark.createDataFrame([], _SUMMARY), 0
        else:
            summary, n_total = spark.read.schema(_SUMMARY).parquet(prev.path), prev.n_total
        new = new_sales(batch, batch_id, f"{state_dir}/counted", ["at", "artist"])
        counts = new.groupBy("artist").agg(F.count(F.lit(1)).alias("est"))
        n_batch = counts.agg(F.coalesce(F.sum("est"), F.lit(0))).collect()[0][0]
        reduced = merge_summary(spark.createDataFrame([], _SUMMARY), counts, counters)
        merged = merge_summary(summary, reduced, counters)
        path = f"{state_dir}/summaries/{batch_id}-{uuid.uuid4().hex}"
        merged.coalesce(1).write.parquet(path)
        spark.createDataFrame([(batch_id, path, int(n_total + n_batch))], _COMMITS) \
            .coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")

    w = (named.writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 minutes")
    return w.start()


def read_heavy_hitters(spark: SparkSession, state_dir: str, share: float = 0.005,
                       counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Artists whose estimate reaches ``share`` of all distinct sales.

    With error at most N / (counters + 1) = 0.005 N, every artist holding 1% of
    sales is listed and none holding under 0.5% is.
    """
    last = _latest_commit(spark, state_dir)
    if last is None:
        return spark.createDataFrame([], "artist string, est_sales bigint")
    summary = spark.read.schema(_SUMMARY).parquet(last.path)
    return (summary.where(F.col("est") >= F.lit(share * last.n_total))
            .select("artist", F.col("est").alias("est_sales")))
