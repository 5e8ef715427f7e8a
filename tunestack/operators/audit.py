"""Warehouse audits: declared constraints and replayed facts.

Parquet enforces no keys, so the rules the relational schema declared are
checked by a job.  Every check is an aggregate or an anti-join on
pre-aggregated keys: the fact table is reduced to one row per foreign-key
value before it meets a parent table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack import schemas

PRIMARY_KEYS = {"country": "country_id", "genre": "genre_id", "artist": "artist_id",
                "item": "item_id", "item_genre": "item_genre_id", "sale_event": "sale_id"}
UNIQUE_NAMES = {"genre": "genre", "artist": "artist_name", "country": "country"}
FOREIGN_KEYS = [  # (child table, column, parent table, parent key)
    ("item", "artist_id", "artist", "artist_id"),
    ("item_genre", "item_id", "item", "item_id"),
    ("item_genre", "genre_id", "genre", "genre_id"),
    ("sale_event", "item_id", "item", "item_id"),
    ("sale_event", "country_id", "country", "country_id"),
]
AUDITED = ["country", "genre", "artist", "item", "item_genre", "sale_event"]


def _rule(table: str, rule: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col("v").cast("long").alias("violations"))


def _shared_values(df: DataFrame, col: str, count_nulls: bool) -> DataFrame:
    """Rows whose ``col`` another row also has (plus null rows if asked)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(col).isNull(), F.lit(1 if count_nulls else 0)) \
        .when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0))
    return counts.agg(F.coalesce(F.sum(bad * F.col("n")), F.lit(0)).alias("v"))


def constraint_audit(tables) -> DataFrame:
    """(table_name, rule, violations) for every rule, zero counts included."""
    parts = []
    for table in AUDITED:
        df = tables.table(table)
        cols = schemas.WAREHOUSE[table].fieldNames()
        # One aggregate counts the nulls of every column; its row is then
        # turned into one row per not-null rule.
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        per_rule = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("v"))
            for c in cols])).alias("r"))
        parts.append(per_rule.select(F.lit(table).alias("table_name"), "r.rule",
                                     F.col("r.v").cast("long").alias("violations")))
        pk = PRIMARY_KEYS[table]
        parts.append(_rule(table, f"primary_key:{pk}", _shared_values(df, pk, True)))
        if table in UNIQUE_NAMES:
            name = UNIQUE_NAMES[table]
            parts.append(_rule(table, f"unique:{name}", _shared_values(df, name, False)))
    for child, col, parent, key in FOREIGN_KEYS:
        values = (tables.table(child).where(F.col(col).isNotNull())
                  .groupBy(col).agg(F.count(F.lit(1)).alias("n")))
        keys = tables.table(parent).select(F.col(key).alias(col)).distinct()
        orphans = values.join(keys, col, "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        parts.append(_rule(child, f"foreign_key:{col}", orphans))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_replay_audit(sales: DataFrame) -> DataFrame:
    """Groups of facts equal in every column but sale_id, with two or more rows."""
    key = ["sale_time", "amount", "item_id", "country_id"]
    return (sales.groupBy(*key)
            .agg(F.min("sale_id").alias("first_sale_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_sale_id", *key, "copies"))


def identity_collisions(items: DataFrame, id_col: str = "sale_id") -> DataFrame:
    """Ids shared by feed items that differ in some field (hash collisions).

    A 64-bit hash of ~10^11 identities can collide; this job finds it.  One
    row per colliding id with the number of distinct identities behind it.
    """
    ident = F.to_json(F.struct(*[F.col(f) for f in schemas.FEED_ITEM_FIELDS]))
    return (items.select(id_col, F.xxhash64(ident).alias("h"), ident.alias("ident"))
            .dropDuplicates([id_col, "h", "ident"])
            .groupBy(id_col).agg(F.count(F.lit(1)).alias("identities"))
            .where(F.col("identities") > 1))


def reject_summary(marked: DataFrame) -> DataFrame:
    """(reason, records): how many sale records each cleaning rule rejected."""
    return (marked.where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records")))
