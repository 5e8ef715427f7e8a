"""Loading a clean batch into the warehouse: dimensions, items, bridge, facts.

Every step is an anti-join of the batch against what is stored, so a rerun of
the same batch -- after success or after a crash part-way -- adds nothing
twice.  New rows are checkpointed (lineage cut, result fixed) before they are
appended, so the count reported is what was written and a retried task cannot
see its own append.  Tables are written parents first; facts last.

Surrogate ids are 64-bit hashes of the natural key: stable across reruns, and
assigned without any global sort or counter.  A fact's id has its day, a hash and a
serial number that tells apart the few sales of a day whose hashes meet.  Loads take
turns (:meth:`tunestack.sources.warehouse.Warehouse.writing`), so two at once add nothing twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.functions.text import country_alias
from tunestack.operators.filters import present_values
from tunestack.session import shared_root

# Item type ids as seeded in the warehouse: 1 = album, 2 = track.
ITEM_TYPE_IDS = {"album": 1, "track": 2}
_MASK = 0x7FFFFFFFFFFFFFFF
DIMENSIONS = {  # dimension -> (table, id column, name column)
    "genre": ("genre", "genre_id", "genre"),
    "artist": ("artist", "artist_id", "artist_name"),
    "country": ("country", "country_id", "country"),
}


def surrogate_id(kind: str, *cols) -> F.Column:
    """Positive 64-bit id: a hash of the table name and the natural key."""
    return F.xxhash64(F.lit(kind), *cols).bitwiseAND(F.lit(_MASK))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; set one only where none is configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or f"{shared_root(spark)}/checkpoints")


def fixed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def type_id(c) -> F.Column:
    t = F.col(c) if isinstance(c, str) else c
    return (F.when(t == "album", F.lit(ITEM_TYPE_IDS["album"]))
            .when(t == "track", F.lit(ITEM_TYPE_IDS["track"])).cast("long"))


def batch_keys(clean: DataFrame) -> DataFrame:
    """Lookup keys of a clean batch, one row per record and genre."""
    exploded = clean.select(F.explode("genres").alias("genre"), "artist", "country")
    return exploded.select(F.lower("genre").alias("genre_key"),
                           F.lower("artist").alias("artist_key"),
                           country_alias("country").alias("country_key"))


def new_dimension_members(keys: DataFrame, wh) -> DataFrame:
    """(dimension, value) of the batch not stored yet; exact comparison."""
    parts = []
    for dim, col in (("genre", "genre_key"), ("artist", "artist_key"), ("country", "country_key")):
        table, _, name = DIMENSIONS[dim]
        stored = wh.table(table).select(F.col(name).alias("value"))
        vals = keys.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
        parts.append(vals.join(stored, "value", "left_anti")
                     .select(F.lit(dim).alias("dimension"), "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@dataclass
class LoadResult:
    added: dict
    new_items: DataFrame | None = None
    new_facts: DataFrame | None = None
    rejects: DataFrame | None = None


def upsert_dimensions(keys: DataFrame, wh, added: dict) -> None:
    """Insert new genres, artists and countries; stored rows never change."""
    members = fixed(new_dimension_members(keys, wh))
    counts = {r.dimension: r["count"] for r in members.groupBy("dimension").count().collect()}
    for dim, (table, id_col, name) in DIMENSIONS.items():
        n = int(counts.get(dim, 0))
        if n:
            rows = (members.where(F.col("dimension") == dim)
                    .select(surrogate_id(dim, "value").alias(id_col), F.col("value").alias(name)))
            wh.append(table, rows)
        added[table] = n


ITEM_KEY = ["item_name", "artist_id", "item_type_id"]
_BATCH_ITEM_KEY = ["item_name", "artist_key", "item_type_id"]


def _batch_item_cols(clean: DataFrame) -> list:
    return [F.col("title").alias("item_name"), F.lower("artist").alias("artist_key"),
            type_id("type").alias("item_type_id")]


def _with_artist_id(df: DataFrame, wh) -> DataFrame:
    artist = wh.table("artist").select("artist_id", F.col("artist_name").alias("artist_key"))
    return df.join(artist, "artist_key").drop("artist_key")


def batch_items(clean: DataFrame, wh) -> DataFrame:
    """One row per item identity of the batch, with its earliest (sale time, image).

    Records are reduced to identities before they meet the artist table, so a
    hot album's records collapse in the partial aggregate.
    """
    firsts = (clean.select(*_batch_item_cols(clean), "at", "image")
              .groupBy(*_BATCH_ITEM_KEY).agg(F.min(F.struct("at", "image")).alias("first")))
    return _with_artist_id(firsts, wh)


def batch_item_genres(clean: DataFrame, wh) -> DataFrame:
    """Distinct (item_id, lower-case genre) pairs of the batch's records."""
    pairs = (clean.select(*_batch_item_cols(clean), F.explode("genres").alias("g"))
             .select(*_BATCH_ITEM_KEY, F.lower("g").alias("genre_key")).distinct())
    return (_with_artist_id(pairs, wh)
            .select(surrogate_id("item", *ITEM_KEY).alias("item_id"), "genre_key").distinct())


def upsert_items(clean: DataFrame, wh, added: dict) -> DataFrame:
    """Insert unseen (title, artist, type) items; image from the earliest sale."""
    stored = wh.table("item").select(*ITEM_KEY)
    new = (batch_items(clean, wh).join(stored, ITEM_KEY, "left_anti")
           .select(surrogate_id("item", *ITEM_KEY).alias("item_id"), "item_type_id",
                   "item_name", "artist_id", F.col("first.image").alias("item_image")))
    new = fixed(new)
    n = new.count()
    if n:
        wh.append("item", new)
    added["item"] = n
    return new


def link_new_items(clean: DataFrame, wh, added: dict) -> None:
    """Link items created by this batch to every one of their own genres.

    "Created by this batch" is decided against the bridge, not the item
    table: a batch item whose id is its own identity hash and which has no
    link yet.  So a load that crashed between writing items and links
    finishes the links on rerun, while items stored earlier never gain genres.
    """
    stored_items = wh.table("item").select("item_id")
    linked = wh.table("item_genre").select("item_id").distinct()
    genre = (
        wh.table("genre").select("genre_id", F.col("genre").alias("genre_key")))
    links = (batch_item_genres(clean, wh)
             .join(stored_items, "item_id", "left_semi")
             .join(linked, "item_id", "left_anti")
             .join(genre, "genre_key")
             .select(surrogate_id("item_genre", "item_id", "genre_id").alias("item_genre_id"),
                     "item_id", "genre_id"))
    links = fixed(links)
    n = links.count()
    if n:
        wh.append("item_genre", links)
    added["item_genre"] = n


def resolve_fact_keys(clean: DataFrame, wh) -> tuple[DataFrame, DataFrame]:
    """(resolved, unresolved): each clean record with its item and country ids."""
    # Several stored items may share one identity; a sale belongs to the first of them.
    item = wh.table("item").groupBy(*ITEM_KEY).agg(F.min("item_id").alias("item_id"))
    country = wh.table("country").select(
        "country_id", F.col("country").alias("country_key"))
    artist = wh.table("artist").select("artist_id", F.col("artist_name").alias("artist_key"))
    check = F.col("sale_check") if "sale_check" in clean.columns else F.lit(0).cast("long")
    base = clean.select(
        "poll_id", "item_pos", "sale_id", check.alias("sale_check"), F.col("at").alias("sale_time"),
        F.col("cents").alias("amount"), F.col("title").alias("item_name"),
        F.lower("artist").alias("artist_key"), type_id("type").alias("item_type_id"),
        country_alias("country").alias("country_key"))
    joined = (base.join(artist, "artist_key", "left").join(item, ITEM_KEY, "left")
              .join(country, "country_key", "left"))
    ok = joined.where(F.col("item_id").isNotNull() & F.col("country_id").isNotNull())
    bad = joined.where(F.col("item_id").isNull() | F.col("country_id").isNull()).select(
        "poll_id", "item_pos", "sale_id",
        F.when(F.col("item_id").isNull(), F.lit("item unresolved"))
        .otherwise(F.lit("country unresolved")).alias("reason"))
    return (ok.select("poll_id", "item_pos", "sale_id", "sale_check", "sale_time", "amount", "item_id",
                      "country_id"), bad)


#: Bits of a fact's id below its day: a part of the sale's hash, then the serial number.
HASH_BITS, SERIAL_BITS = 43, 4


def day_slot(day: str, sale_hash: str) -> F.Column:
    """A fact's id without its serial number."""
    date = F.unix_date(day).cast("long").bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(date, HASH_BITS).bitwiseOR(F.col(sale_hash).bitwiseAND(F.lit((1 << HASH_BITS) - 1)))


def append_facts(resolved: DataFrame, wh, added: dict, same_days: Column) -> DataFrame:
    """Append one fact per distinct sale not stored yet; returns them with the first ``poll_id`` that had them.

    ``same_days`` is a literal filter on ``sale_date`` that keeps at least the days of the batch.
    Sales are the same only if both of their hashes are (``sale_id`` and ``sale_check`` of the
    records).  The days that gain sales are noted before the facts appear, for the reports.
    """
    fields = ["poll_id", "item_pos", "sale_time", "amount", "item_id", "country_id"]
    batch = (resolved.groupBy(F.col("sale_id").alias("sale_hash"), "sale_check")
             .agg(F.min(F.struct(*fields)).alias("first")).select("sale_hash", "sale_check", "first.*")
             .withColumn("sale_date", F.to_date("sale_time"))
             .withColumn("slot", day_slot("sale_date", "sale_hash")))
    # Snapshot facts don't say which feed item they were, so only loaded ones are compared.
    identity = F.struct("sale_hash", "sale_check")
    known = (wh.read_own("sale_event").where(same_days)
             .groupBy(F.shiftright("sale_id", SERIAL_BITS).alias("slot")).agg(F.collect_list(identity).alias("known")))
    serial = (F.coalesce(F.size("known"), F.lit(0))
              + F.row_number().over(Window.partitionBy("slot").orderBy("sale_hash", "sale_check")) - 1)
    new = (batch.join(known, "slot", "left")
           .where(F.col("known").isNull() | ~F.array_contains("known", identity))
           .withColumn("serial", serial)
           .withColumn("sale_id", F.when(F.col("serial") < 1 << SERIAL_BITS, F.shiftleft("slot", SERIAL_BITS)
                                         + F.col("serial")).otherwise(F.raise_error(F.lit("no free sale id")))))
    new = fixed(new.select("sale_id", *fields, "sale_hash", "sale_check", "sale_date"))
    n = new.count()
    if n:
        wh.append("gained_day", new.select(F.lit(uuid.uuid4().hex).alias("gain_id"),
                                           F.col("sale_date").alias("report_date")).distinct())
        wh.append("sale_event", new)
    added["sale_event"] = n
    return new


def load_batch(clean: DataFrame, wh, fixed_input: bool = False) -> LoadResult:
    """Load one clean batch in dependency order; returns rows added per table.

    ``clean`` must carry ``sale_id, at, cents, country, artist, type, image,
    title, genres`` (and ``poll_id, item_pos`` for rejects).  The batch is
    checkpointed once (unless ``fixed_input`` says the caller did) so every
    step reads the same rows.
    """
    added: dict = {}
    if not fixed_input:
        clean = fixed(clean)
    if clean.isEmpty():
        empty = {t: 0 for t in ("genre", "artist", "country", "item", "item_genre", "sale_event")}
        return LoadResult(empty)
    with wh.writing():
        wh.refresh()
        upsert_dimensions(batch_keys(clean), wh, added)
        new_items = upsert_items(clean, wh, added)
        link_new_items(clean, wh, added)
        resolved, rejects = resolve_fact_keys(clean, wh)
        # Taken from the records, since their days are known before their items are looked up.
        same_days = present_values(clean.select(F.to_date("at").alias("sale_date")), "sale_date")
        new_facts = append_facts(resolved, wh, added, same_days)
    return LoadResult(added, new_items, new_facts, fixed(rejects))


def describe_facts(facts: DataFrame, wh, *more: str) -> DataFrame:
    """Facts with their item name, lower-case artist, type id and country name.

    ``more`` names further columns of the facts to keep.
    """
    item = wh.table("item").select("item_id", "item_name", "artist_id", "item_type_id")
    artist = wh.table("artist").select("artist_id", "artist_name")
    country = wh.table("country").select("country_id", "country")
    return (facts.join(item, "item_id").join(artist, "artist_id").join(country, "country_id")
            .select("sale_id", "sale_time", "amount", "item_name", "artist_name",
                    "item_type_id", "country", *more))
