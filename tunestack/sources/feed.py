"""The landed sales feed, read under its declared nested schema.

Two landing formats are supported:

* Parquet rows ``(poll_id, polled_at, event_type, items)``, one per event;
* raw JSON poll responses, one document per line:
  ``{"poll_id", "polled_at", "events": [{"event_type", "items": [...]}]}``.

Rows that do not fit the schema are returned separately as rejects with the
raw text (JSON) or the row's keys (Parquet) -- never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack import schemas
from tunestack.session import use_utc

CORRUPT = "_corrupt_record"

JSON_DOCUMENT = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("events", T.ArrayType(T.StructType([
        T.StructField("event_type", T.StringType()),
        T.StructField("items", T.ArrayType(schemas.FEED_ITEM)),
    ]))),
    T.StructField(CORRUPT, T.StringType()),
])


def feed_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FEED_EVENTS.fields])


def split_feed(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events under the declared schema, and rejects (items unreadable)."""
    ok = events.where(F.col("items").isNotNull())
    bad = events.where(F.col("items").isNull()).select(
        "poll_id", "polled_at", F.lit("items unreadable").alias("reason"),
        F.lit(None).cast("string").alias("raw"))
    return feed_columns(ok), bad


def read_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed Parquet feed events: (events, rejects)."""
    use_utc(spark)
    return split_feed(spark.read.schema(schemas.FEED_EVENTS).parquet(path))


def parse_feed_json(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed JSON poll documents (see ``JSON_DOCUMENT``) to (events, rejects)."""
    bad = docs.where(F.col(CORRUPT).isNotNull() | F.col("events").isNull()).select(
        "poll_id", "polled_at", F.lit("document unreadable").alias("reason"),
        F.col(CORRUPT).alias("raw"))
    events = (docs.where(F.col(CORRUPT).isNull() & F.col("events").isNotNull())
              .select("poll_id", "polled_at", F.explode("events").alias("e"))
              .select("poll_id", "polled_at", F.col("e.event_type").alias("event_type"),
                      F.col("e.items").alias("items")))
    ok, bad_items = split_feed(events)
    return ok, bad.unionByName(bad_items)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Poll responses ``(poll_id, polled_at, body)`` with ``readable`` and their ``events``.

    A body that is not one whole JSON document with an event list is unreadable, and has none.
    """
    fields = [f for f in JSON_DOCUMENT.fields if f.name not in ("poll_id", "polled_at")]
    document = F.from_json("body", T.StructType(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = responses.withColumn("document", document)
    readable = F.col("document.events").isNotNull() & F.col(f"document.{CORRUPT}").isNull()
    return parsed.select("poll_id", "polled_at", "body", readable.alias("readable"),
                         F.when(readable, F.col("document.events")).alias("events"))


def read_feed_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed JSON poll responses; malformed lines go to rejects."""
    use_utc(spark)
    docs = (spark.read.schema(JSON_DOCUMENT).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    return parse_feed_json(docs)
