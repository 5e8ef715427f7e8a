"""Warehouse jobs: the ingest load, its steps, audits, table I/O and reset.

Jobs that write take ``warehouse_dir``: the store to load into, layered on
the data folder's ``wh_*`` snapshot.  Without one they load into a fresh
store under the session's shared folder, so every run starts from the same
snapshot and returns what that run appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import schemas
from tunestack.operators import audit as A
from tunestack.operators import clean as C
from tunestack.operators import extract as E
from tunestack.operators import load as L
from tunestack.operators.genre_refresh import refresh_item_genres
from tunestack.operators.merge import merge_artists, merge_genres
from tunestack.operators.repair import repair
from tunestack.plans.ingest_jobs import feed_rejects, gazetteer, marked_sales, page_fields, write_rejects
from tunestack.session import fresh_folder
from tunestack.sources.feed import parse_responses, split_feed
from tunestack.sources.tables import SnapshotTables
from tunestack.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
                   ) -> Warehouse:
    root = warehouse_dir or fresh_folder(spark, "warehouse")
    return Warehouse(spark, root, base_dir=data_dir).create()


def clean_batch(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Clean sale records of the data folder's feed; rejects are written aside."""
    marked = L.fixed(marked_sales(spark, data_dir))
    rejects = C.reject_rows(marked).unionByName(feed_rejects(spark, data_dir), allowMissingColumns=True)
    write_rejects(rejects, rejects_dir or fresh_folder(spark, "sale_rejects"))
    return C.clean_rows(marked)


def _added_rows(spark: SparkSession, added: dict) -> DataFrame:
    order = ["genre", "artist", "country", "item", "item_genre", "sale_event"]
    return spark.createDataFrame([(t, int(added.get(t, 0))) for t in order],
                                 "table_name string, added bigint")


def warehouse_load_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Load the feed's clean batch; one row per table with the rows it added."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    result = L.load_batch(clean_batch(spark, data_dir), wh, fixed_input=True)
    return _added_rows(spark, result.added)


def feed_to_warehouse_job(spark, data_dir, warehouse_dir=None, rejects_dir=None) -> DataFrame:
    """The whole ingest: feed and pages in, facts appended; returns those facts."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    rejects_dir = rejects_dir or fresh_folder(spark, "ingest_rejects")
    result = L.load_batch(clean_batch(spark, data_dir, rejects_dir), wh, fixed_input=True)
    if result.rejects is not None:
        write_rejects(result.rejects, rejects_dir)
    if result.new_facts is None:
        return spark.createDataFrame([], "sale_id bigint, sale_time timestamp, amount bigint, "
                                         "item_name string, artist_name string, "
                                         "item_type_id bigint, country string")
    return L.describe_facts(result.new_facts, wh)


def ingest_responses(spark: SparkSession, responses: DataFrame, data_dir: str, warehouse_dir: str | None = None,
                     quarantine_dir: str | None = None, rejects_dir: str | None = None) -> DataFrame:
    """Ingest poll responses as the marketplace sends them, and account for each.

    ``responses`` has ``poll_id, polled_at, body``, the body being one JSON document.
    Unreadable ones are kept whole in ``quarantine_dir``; records that cleaning or key
    lookup rejects go to ``rejects_dir`` with their reason.  Per response: ``events`` of
    any type, sale ``records``, those that are ``clean``, and facts ``loaded``.  A sale that
    several responses sent counts as loaded by the one with the lowest ``poll_id``.
    """
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    parsed = L.fixed(parse_responses(responses))
    write_rejects(parsed.where("not readable").select("poll_id", "polled_at", "body"),
                  quarantine_dir or fresh_folder(spark, "unreadable_responses"))
    events, feed_rejects = split_feed(parsed.select("poll_id", "polled_at", F.explode("events").alias("e"))
                                      .select("poll_id", "polled_at", "e.*"))
    pages = C.page_info(page_fields(spark, data_dir), gazetteer(spark, data_dir))
    marked = L.fixed(C.mark_rejects(E.sale_records(events), pages))
    result = L.load_batch(C.clean_rows(marked), wh, fixed_input=True)
    rejects = C.reject_rows(marked).unionByName(feed_rejects, allowMissingColumns=True)
    if result.rejects is not None:
        rejects = rejects.unionByName(result.rejects, allowMissingColumns=True)
    write_rejects(rejects, rejects_dir or fresh_folder(spark, "ingest_rejects"))
    found = marked.groupBy("poll_id").agg(F.count("*").alias("records"), F.count_if(F.col("reason").isNull())
                                          .alias("clean"))
    account = parsed.select("poll_id", "readable", F.coalesce(F.size("events"), F.lit(0)).cast("long").alias("events"))
    account = account.withColumn("events", F.when(F.col("readable"), F.col("events")).otherwise(0))
    loaded = (spark.createDataFrame([], "poll_id bigint, loaded bigint") if result.new_facts is None else
              result.new_facts.groupBy("poll_id").agg(F.count("*").alias("loaded")))
    return account.join(found, "poll_id", "left").join(loaded, "poll_id", "left").na.fill(
        0, ["records", "clean", "loaded"])


def warehouse_repair_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Merge what overlapping loads stored twice; one row per remaining item."""
    return repair(open_warehouse(spark, data_dir, warehouse_dir))


def loaded_warehouse(spark, data_dir, warehouse_dir=None) -> Warehouse:
    """The warehouse once the whole feed is in it."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    L.load_batch(clean_batch(spark, data_dir), wh, fixed_input=True)
    return wh


def genre_merge_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Load the feed, then merge genres that differ only in spelling."""
    return merge_genres(loaded_warehouse(spark, data_dir, warehouse_dir))


def artist_merge_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Load the feed, then merge artists stored under several names by the releases they share."""
    return merge_artists(loaded_warehouse(spark, data_dir, warehouse_dir))


def item_genre_refresh_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Correct the genres of stored items from the pages behind the feed's clean sales."""
    clean = L.fixed(C.clean_rows(marked_sales(spark, data_dir)))
    return refresh_item_genres(clean, open_warehouse(spark, data_dir, warehouse_dir))


def new_dimension_members_job(spark, data_dir) -> DataFrame:
    tables = SnapshotTables(spark, data_dir)
    keys = L.batch_keys(C.clean_rows(marked_sales(spark, data_dir)))
    return L.new_dimension_members(keys, tables)


def dimension_upsert_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    clean = L.fixed(C.clean_rows(marked_sales(spark, data_dir)))
    L.upsert_dimensions(L.batch_keys(clean), wh, {})
    parts = [wh.table(table).select(F.lit(dim).alias("dimension"), F.col(id_col).alias("id"),
                                    F.col(name).alias("name"))
             for dim, (table, id_col, name) in L.DIMENSIONS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def item_upsert_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    clean = L.fixed(C.clean_rows(marked_sales(spark, data_dir)))
    L.upsert_dimensions(L.batch_keys(clean), wh, {})
    L.upsert_items(clean, wh, {})
    return wh.table("item")


def item_genre_bridge_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    clean = L.fixed(C.clean_rows(marked_sales(spark, data_dir)))
    L.upsert_dimensions(L.batch_keys(clean), wh, {})
    L.upsert_items(clean, wh, {})
    L.link_new_items(clean, wh, {})
    return wh.table("item_genre")


def fact_key_resolve_job(spark, data_dir, warehouse_dir=None, rejects_dir=None) -> DataFrame:
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    clean = L.fixed(C.clean_rows(marked_sales(spark, data_dir)))
    L.upsert_dimensions(L.batch_keys(clean), wh, {})
    L.upsert_items(clean, wh, {})
    resolved, rejects = L.resolve_fact_keys(clean, wh)
    write_rejects(rejects, rejects_dir or fresh_folder(spark, "resolve_rejects"))
    return resolved.drop("sale_id", "sale_check")


def fact_append_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    result = L.load_batch(clean_batch(spark, data_dir), wh, fixed_input=True)
    if result.new_facts is None:
        return spark.createDataFrame([], schemas.WAREHOUSE["sale_event"])
    return result.new_facts.select(*schemas.WAREHOUSE["sale_event"].fieldNames())


def constraint_audit_job(spark, data_dir) -> DataFrame:
    return A.constraint_audit(SnapshotTables(spark, data_dir))


def fact_replay_audit_job(spark, data_dir) -> DataFrame:
    return A.fact_replay_audit(SnapshotTables(spark, data_dir).table("sale_event"))


def sale_id_collision_audit_job(spark, data_dir) -> DataFrame:
    """Sale ids that two different feed items hash to (expected: none)."""
    from tunestack.operators.extract import sale_items_flatten
    from tunestack.plans.ingest_jobs import feed_events
    return A.identity_collisions(sale_items_flatten(feed_events(spark, data_dir)))


def reject_summary_job(spark, data_dir) -> DataFrame:
    """Rejected sale records per cleaning rule, for the ingest's quality report."""
    return A.reject_summary(marked_sales(spark, data_dir))


def dimension_scan(tables, dimension: str | None = None) -> DataFrame:
    """(dimension, name, id) of the stored rows of one dimension (or all four)."""
    dims = {"genre": ("genre", "genre", "genre_id"), "artist": ("artist", "artist_name", "artist_id"),
            "country": ("country", "country", "country_id"),
            "item": ("item", "item_name", "item_id")}
    chosen = [dimension] if dimension else list(dims)
    parts = [tables.table(dims[d][0]).select(F.lit(d).alias("dimension"),
                                             F.col(dims[d][1]).alias("name"),
                                             F.col(dims[d][2]).alias("id")) for d in chosen]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_scan_job(spark, data_dir, dimension: str | None = None) -> DataFrame:
    return dimension_scan(SnapshotTables(spark, data_dir), dimension)


def warehouse_table_io_job(spark, data_dir, table: str = "sale_event", mode: str = "read",
                           rows: DataFrame | None = None, warehouse_dir=None) -> DataFrame:
    """Read a warehouse table in full, or append ``rows`` and return the table after."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    cols = schemas.WAREHOUSE[table].fieldNames()
    if mode == "append":
        if rows is None:
            raise ValueError("append needs rows")
        wh.append(table, rows)
    elif mode != "read":
        raise ValueError("mode must be 'read' or 'append'")
    return wh.table(table).select(*cols)


ALL_TABLES = ["sale_event", "item_genre", "item", "artist", "genre", "country", "item_type",
              "subscribers"]


def table_rows(wh: Warehouse) -> DataFrame:
    """(table_name, rows) of all eight warehouse tables, as one query."""
    counts = [wh.table(n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in ALL_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def warehouse_init_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Create the warehouse on the data folder's snapshot and seed the item
    types (a no-op for a store that has them); row counts of all tables."""
    return table_rows(open_warehouse(spark, data_dir, warehouse_dir))


def warehouse_reset_job(spark, data_dir, warehouse_dir=None) -> DataFrame:
    """Empty the six data tables (children first); counts of all tables after."""
    wh = open_warehouse(spark, data_dir, warehouse_dir)
    wh.reset()
    return table_rows(wh)
