"""Quality rules that clean a text line by line before judging the document.

Each line is tested for unusual punctuation, navigation and boilerplate; failing
lines are removed.  A document is rejected when too little of it is left, when it
has too few words, or when it repeats itself too much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.text import WORD, words

SYMBOLS = "#*$%&|<>"
#: Words in a run of the repetition rule, a power of two.
WINDOW = 8

#: Wording of notices that pages repeat around their text.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie policy|"
    r"(uses?|accept( all)?) cookies|enable javascript|powered by wordpress|"
    r"subscribe to our newsletter|click here to|skip to (main )?content"
)
#: Notices are short; longer lines that mention such words are prose.
NOTICE_CHARS = 300
#: Between the entries of menus and paths.
SEPARATORS = r"\s[|>»›•·]\s"
#: Punctuation that prose has rarely: symbols, and marks in a row other than dots.
ODD_PUNCTUATION = r"[#*$%&|<>]+|!{2,}|\?{2,}"
#: One word four times in a row.
STUTTER = r"(?<!\S)(\S++)(?: \1){3}(?!\S)"


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(tokens: Column) -> Column:
    """Number of words in 8-word runs that the list holds twice or more.

    Runs are compared by 64-bit hashes within one text.  The hash of a run is made
    from those of its halves, so each word costs three hashes of two values.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
        twice = bound(placed, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda e, j: same(s, e, j - 1) | same(s, e, j + 1)), lambda e: e["i"])))
        return bound(twice, lambda t: F.aggregate(
            F.transform(t, lambda p, j: F.least(F.coalesce(F.get(t, j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    def doubled(hashes: Column, half: int) -> Column:
        return bound(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + half))))

    runs, half = tokens, 1
    while half < WINDOW:
        runs, half = doubled(runs, half), 2 * half
    whole = F.slice(runs, 1, F.size(tokens) - (WINDOW - 1))
    counted = bound(whole, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, counted).otherwise(0).cast("long")


def notice(line: Column) -> Column:
    return (F.length(line) <= NOTICE_CHARS) & line.rlike(BOILERPLATE)


def noise(line: Column) -> Column:
    """True for menus, symbol noise, and lines that stutter through half their words."""
    n_words = F.size(F.split(line, " "))
    return ((F.regexp_count(line, F.lit(ODD_PUNCTUATION)) * 4 > n_words)
            | (F.regexp_count(line, F.lit(SEPARATORS)) >= 3)
            | (F.regexp_count(line, F.lit(STUTTER)) * 8 > n_words))


def may_hold_noise(text: Column, n_symbols: Column) -> Column:
    """Whether to look for :func:`noise`: without its marks and stutters no line has any."""
    marks = reduce(lambda a, b: a | b, [text.contains(m) for m in ("!!", "??", "»", "›", "•", "·")])
    return (n_symbols > 0) | marks | text.rlike(STUTTER)


def judge(docs: DataFrame, text_col: str = "text", min_words: int = 20,
          max_repeat_percent: int = 30, min_left_percent: int = 50) -> DataFrame:
    """``docs`` with the column ``quality``, a struct of figures and verdicts.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed`` (too few words, or over ``max_repeat_percent`` of them in
    repeated 8-word runs), ``clean_text`` (the lines that pass) and ``kept``
    (not ``base_failed``, and ``clean_text`` has at least ``min_left_percent`` of
    the text's characters).

    A null or blank text has no words and is rejected.  Each row is judged by
    itself, so repeated rows get equal verdicts; an empty table stays empty.  A
    column ``quality`` of the input is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Plain columns: fields of a struct would be inlined and computed at each use.
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "quality"]).alias("row"),
        text.alias("text"), words(text).alias("tokens"), F.split(text, "\n", -1).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    with_word = F.filter("lines", lambda x: x.rlike(WORD))
    passing = F.when(may_hold_noise(F.col("text"), F.col("n_symbols")),
                     F.filter("lines", lambda x: ~(noise(x) | notice(x)))
                     ).otherwise(F.filter("lines", lambda x: ~notice(x)))
    counted = split.select(
        "row", F.size("tokens").cast("long").alias("n_words"),
        F.aggregate("tokens", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        "n_symbols",
        bound(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        F.array_join(passing, "\n").alias("clean_text"), F.length("text").alias("n_chars"))
    base_failed = ((F.col("n_words") < min_words)
                   | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent))
    enough_left = F.length("clean_text") * 100 >= F.col("n_chars") * min_left_percent
    return counted.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "clean_text", (~base_failed & enough_left).alias("kept")
        ).alias("quality"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents that pass, with their failing lines removed; other columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col(text_col).alias("text"))
    good = judge(rows).filter(F.col("quality.kept"))
    return good.select(*[(F.col("quality.clean_text") if c == text_col else F.col("document")[c]).alias(c)
                         for c in docs.columns])


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
