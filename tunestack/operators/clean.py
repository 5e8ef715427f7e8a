"""Cleaning: entity filtering, genre lists, titles, artists, cents, clean sales.

All cleaning is native column expressions.  The entity filter stands in for
a named-entity model with a gazetteer of ``(phrase, label)`` rows: a tag is
dropped when a run of its words equals a place (GPE) or person (PERSON)
phrase.  The gazetteer is a short list, which Spark broadcasts below its size
threshold, so checking a tag costs one hash lookup per word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions import text
from tunestack.functions.money import to_cents

DROP_LABELS = ("GPE", "PERSON")

# Cleaned fields in the order a reject names the first missing one.
CLEAN_FIELDS = ["cents", "country", "artist", "at", "type", "image", "url", "title", "genres"]


def blocked_phrases(gazetteer: DataFrame, labels=DROP_LABELS) -> DataFrame:
    """Distinct phrases (as word arrays) carrying a dropping label."""
    words = text.entity_words("phrase")
    return (gazetteer.where(F.col("label").isin(list(labels)))
            .select(words.alias("pwords")).where(F.size("pwords") > 0).distinct()
            .select(F.col("pwords")[0].alias("first_word"), "pwords"))


def flag_entities(df: DataFrame, tag_col: str, keys: list[str], gazetteer: DataFrame) -> DataFrame:
    """Add ``dropped``: true iff a contiguous run of the tag's words is a blocked phrase.

    ``keys`` must identify rows of ``df``.  Each word position is probed
    against the broadcast phrase list by its first word; the candidate phrase
    is then compared with the slice of words starting there.
    """
    phrases = blocked_phrases(gazetteer)
    words = df.select(*keys, text.entity_words(tag_col).alias("words"))
    positions = words.select(*keys, "words", F.posexplode("words").alias("i", "w"))
    hits = (positions.join(phrases, positions["w"] == phrases["first_word"])
            .where(F.slice("words", F.col("i") + 1, F.size("pwords")) == F.col("pwords"))
            .select(*keys).distinct().withColumn("dropped", F.lit(True)))
    return (df.join(hits, keys, "left")
            .withColumn("dropped", F.coalesce(F.col("dropped"), F.lit(False))))


def entity_tag_filter(tags: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(tag, dropped) for every distinct raw tag."""
    distinct = tags.select("tag").where(F.col("tag").isNotNull()).distinct()
    return flag_entities(distinct, "tag", ["tag"], gazetteer).select("tag", "dropped")


def tag_genres(page_tags: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(url, genres): each page's distinct genre list, or ['Other'] if none survive.

    Tags are exploded with their position, entity-flagged, normalised and
    regrouped per URL; a page whose tags all vanish still gets a row.
    """
    exploded = page_tags.select("url", F.posexplode_outer("tags").alias("pos", "tag"))
    flagged = flag_entities(exploded.where(F.col("tag").isNotNull()), "tag", ["url", "pos"],
                            gazetteer)
    parts = (flagged.where(~F.col("dropped"))
             .select("url", text.normalize_tag("tag").alias("parts")))
    grouped = parts.groupBy("url").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("parts")))).alias("g"))
    urls = page_tags.select("url")
    return (urls.join(grouped, "url", "left")
            .select("url", F.when(F.size(F.coalesce("g", F.array())) > 0, F.col("g"))
                    .otherwise(F.array(F.lit("Other"))).alias("genres")))


def title_clean(page_titles: DataFrame) -> DataFrame:
    return page_titles.select("url", text.clean_title("title").alias("clean_title"))


def artist_clean(names: DataFrame) -> DataFrame:
    """(artist_name, clean_artist) per distinct non-null name."""
    distinct = names.select("artist_name").where(F.col("artist_name").isNotNull()).distinct()
    return distinct.select("artist_name", text.clean_artist("artist_name").alias("clean_artist"))


def page_info(page_fields: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(url, clean_title, genres) per parsed page."""
    genres = tag_genres(page_fields.select("url", "tags"), gazetteer)
    return title_clean(page_fields.select("url", "title")).join(genres, "url")


def mark_rejects(records: DataFrame, pages: DataFrame, round_cents: bool = False, on: str | Column = "url",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Sale records with cleaned fields and ``reason``: the first null cleaned
    field (null reason = clean).  ``pages`` is :func:`page_info` output.

    ``on`` tells which page a record belongs to, one at most; ``keep`` names
    further columns of the pages to keep."""
    joined = records.join(pages, on, "left")
    cleaned = joined.select(
        "poll_id", "item_pos", "sale_id", "sale_check", "polled_at",
        to_cents("amount_paid_usd", round_cents).alias("cents"),
        "country",
        text.clean_artist("artist").alias("artist"),
        "at", "type", "image", "url",
        F.col("clean_title").alias("title"),
        "genres", *keep)
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CLEAN_FIELDS])
    return cleaned.withColumn("reason", reason)


def clean_rows(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reason").isNull()).drop("reason")


def reject_rows(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("reason").isNotNull()).select(
        "poll_id", "item_pos", "sale_id", "reason")


def tags_explode(clean: DataFrame) -> DataFrame:
    """One row per clean record and genre."""
    return clean.withColumn("genre", F.explode("genres")).drop("genres")


def key_normalize(exploded: DataFrame, fold_apostrophes: bool = False) -> DataFrame:
    """Warehouse lookup keys of exploded clean rows."""
    keys = {
        "genre_key": F.lower("genre"),
        "artist_key": F.lower("artist"),
        "country_key": text.country_alias("country"),
        "title_key": F.col("title"),
    }
    if fold_apostrophes:
        keys = {k: text.fold_apostrophes(v) for k, v in keys.items()}
    return exploded.select("poll_id", "item_pos", *[v.alias(k) for k, v in keys.items()])


def latin1_values(artist_names: DataFrame, page_fields: DataFrame) -> DataFrame:
    """(value, flagged) for every distinct artist name, page title and page tag."""
    values = (artist_names.select(F.col("artist_name").alias("value"))
              .unionByName(page_fields.select(F.col("title").alias("value")))
              .unionByName(page_fields.select(F.explode("tags").alias("value"))))
    return (values.where(F.col("value").isNotNull()).distinct()
            .select("value", text.non_latin1("value").alias("flagged")))


def gazetteer_labels(tags: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(tag, labels): sorted distinct labels of every gazetteer phrase found in the tag."""
    phrases = (
        gazetteer.select(text.entity_words("phrase").alias("pwords"), "label")
        .where(F.size("pwords") > 0).distinct()
        .select(F.col("pwords")[0].alias("first_word"), "pwords", "label"))
    words = tags.select("tag", text.entity_words("tag").alias("words"))
    positions = words.select("tag", "words", F.posexplode("words").alias("i", "w"))
    hits = (positions.join(phrases, positions["w"] == phrases["first_word"])
            .where(F.slice("words", F.col("i") + 1, F.size("pwords")) == F.col("pwords"))
            .groupBy("tag").agg(F.array_sort(F.collect_set("label")).alias("labels")))
    return (tags.join(hits, "tag", "left")
            .select("tag", F.coalesce("labels", F.array().cast("array<string>")).alias("labels")))
