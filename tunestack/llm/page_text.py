"""Main text of web pages, with the help of a style tree of each site.

The pages of one host are laid over each other: elements at the same path form one
node of the site's style tree.  A node whose pages show many different layouts and
texts is important; one that looks and reads alike everywhere belongs to the template.
Copies of a page say nothing about that and count once.
Branches of low importance are removed from each page, besides elements that name
themselves menus, notices and the like.  Only counts and low nodes are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, chain

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.store import written

#: Elements that never hold article text.
NOISE_TAGS = frozenset((
    "head title script style noscript template nav footer aside form button select textarea "
    "iframe object svg canvas dialog menu").split())
#: Words of class, id and role that mark menus, notices, adverts and comments.
NOISE_NAMES = frozenset((
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr "
    "notice popup modal overlay newsletter subscribe sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead toolbar share sharing social related comment comments disqus search login "
    "complementary contentinfo").split())
#: Elements inside a line of text; any other starts a new block.
INLINE = frozenset((
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr").split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))

#: Weight of texts beside layouts, importance under which a branch goes, and the
#: number of different pages with it that it takes to judge.
TEXT_WEIGHT, LEAST_IMPORTANCE, LEAST_SEEN = 0.8, 0.15, 8


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


@lru_cache(maxsize=1 << 16)
def named(names: str) -> tuple[str, bool, bool]:
    """Words of an element's names, whether they mark noise, and whether they mark comments."""
    words = re.split(r"[^a-z]+", names.lower())
    return " ".join(words), not NOISE_NAMES.isdisjoint(words), "comment" in words


@dataclass(slots=True)
class Element:
    tag: str
    path: int
    noise: bool
    main: bool
    number: int = -1
    children: list[str] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)


class PageReader(HTMLParser):
    """Blocks of text and elements of one page; tags may be left open or closed twice.

    ``blocks`` has (text, number of its element, whether in the main part), ``elements``
    has (number of the one above, path, layout, text, whether it stands for its path) in the
    order in which they open.  One element of each path on the page stands for it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False, False)]
        self.blocks: list[tuple[str, int, bool]] = []
        self.elements: list[tuple[int, int, int, int, bool]] = []
        self.paths: set[int] = set()
        self.line: list[str] = []

    def end_block(self) -> None:
        if not self.line:
            return
        text = " ".join("".join(self.line).split())
        self.line = []
        if text and not self.open[-1].noise:
            self.blocks.append((text, self.open[-1].number, self.open[-1].main))
            self.open[-1].texts.append(digest(text))

    def close(self) -> None:
        super().close()
        self.end_block()
        while len(self.open) > 1:
            self.leave()

    def leave(self) -> None:
        done = self.open.pop()
        if done.noise:
            return
        text = digest(repr(done.texts))  # of all texts in the branch, without joining them again
        self.open[-1].texts.append(text)
        self.elements[done.number] = (self.open[-1].number, done.path, digest(" ".join(done.children)), text,
                                      done.path not in self.paths)
        self.paths.add(done.path)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.line.append(" ")
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag == "p" or tag == self.open[-1].tag == "li":
            while self.open[-1].tag in ("p", "li") and self.open[-1].tag == tag:
                self.leave()
        above = self.open[-1]
        above.children.append(tag)
        if tag in EMPTY:
            return
        if above.noise:
            self.open.append(Element(tag, 0, True, above.main or tag in MAIN))
            return
        given = dict(attrs)
        words, noisy, comments = named(" ".join([given.get(k) or "" for k in ("class", "id", "role")]))
        noise = (tag in NOISE_TAGS or tag == "header" and not above.main or "hidden" in given
                 or (tag not in ("html", "body", *MAIN) or comments) and noisy)
        element = Element(tag, digest(f"{above.path} {tag} {words}"), noise, above.main or tag in MAIN)
        if not noise:
            element.number = len(self.elements)
            self.elements.append((0, 0, 0, 0, False))  # filled in when it closes
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in EMPTY or self.open[-1].tag != tag and all(e.tag != tag for e in self.open):
            return
        self.end_block()
        while self.open[-1].tag != tag:
            self.leave()
        self.leave()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].noise:
            self.line.append(data)


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader


#: Lists of each page: its elements (number of the one above, path in the style tree,
#: digests of layout and text, whether it stands for its path) and its blocks (text, number of
#: the element, in the main part).
LISTS = {"above": pa.int32(), "path": pa.int64(), "layout": pa.int64(), "digest": pa.int64(),
         "stands": pa.bool_(), "block": pa.string(), "inside": pa.int32(), "main": pa.bool_()}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``LISTS`` in place of their last column, the page's html."""
    def lists(rows: list[list[tuple]], names: list[str]) -> Iterator[pa.Array]:
        starts = pa.array([0, *accumulate(map(len, rows))], pa.int32())
        columns = list(zip(*chain.from_iterable(rows))) or [()] * len(names)
        for name, values in zip(names, columns):
            yield pa.ListArray.from_arrays(starts, pa.array(values, LISTS[name]))

    names = list(LISTS)
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            pages = [read_page(html.as_py()) for html in part.column(part.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *lists([p.elements for p in pages], names[:5]),
                 *lists([p.blocks for p in pages], names[5:])], [*part.schema.names[:-1], *names])


def template_nodes(pages: DataFrame) -> DataFrame:
    """``host, low``: per site the paths of style-tree nodes of low importance.

    ``pages`` has ``host`` and the lists ``path``, ``layout``, ``digest`` and ``stands``.  The
    importance of a node is the entropy of its layouts (its children's tags) and of its texts
    over the site's different pages, each as a share of the most that so many occurrences can
    have.  Pages with equal elements at equal paths are copies, whatever their noise says.
    """
    lists = ["path", "layout", "digest", "stands"]
    different = (pages.select("host", *lists, F.xxhash64("path", "layout", "digest").alias("page"))
                 .dropDuplicates(["host", "page"]))
    seen = different.select("host", F.inline(F.arrays_zip(*lists)))
    each = seen.select("host", "path", "stands", F.explode(F.array(
        *[F.struct(F.lit(c == "digest").alias("is_text"), F.col(c).alias("value")) for c in ("layout", "digest")]
        )).alias("what")).select("host", "path", "stands", "what.*")
    counts = each.groupBy("host", "path", "is_text", "value").agg(
        F.count("*").alias("n"), F.count_if("stands").alias("pages"))
    # Entropy is log m - sum(n log n) / m for n occurrences of each value among m.
    spread = counts.groupBy("host", "path", "is_text").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"),
        F.sum("pages").alias("pages")).filter(F.col("pages") >= LEAST_SEEN)
    share = 1 - F.col("s") / (F.col("m") * F.log("m"))
    importance = F.sum(share * F.when(F.col("is_text"), TEXT_WEIGHT).otherwise(1 - TEXT_WEIGHT))
    return (spread.groupBy("host", "path").agg(importance.alias("importance"))
            .filter(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("low")))


def remaining_blocks(above: Sequence[int], path: Sequence[int], inside: Sequence[int], main: Sequence[bool],
                     low: Collection[int]) -> list[int]:
    """Numbers of the blocks outside low branches: those of the main part if any, else all."""
    gone: list[bool] = []
    for a, p in zip(above, path):
        gone.append(p in low or a >= 0 and gone[a])
    left = [i for i, element in enumerate(inside) if element < 0 or not gone[element]]
    return [i for i in left if main[i]] or left


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row.

    White space inside a block becomes one space and blocks are joined by two line
    feeds.  A null or empty page has an empty text.  Pages without a URL form a site of
    their own.  Repeated rows repeat their result; an empty table gives an empty one.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("url"),
                        F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit("")).alias("host"),
                        F.col(html_col).alias("html"))
    given = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url", "host"))
    # Each page is parsed once; its blocks are chosen when the site's template is known.
    read = written(rows.mapInArrow(_read, f"{given}, above array<int>, path array<long>, layout array<long>, "
                                   "digest array<long>, stands array<boolean>, block array<string>, inside array<int>, "
                                   "main array<boolean>"),
                   "page-blocks")
    # Written first, so that its size is known when the join is planned.
    low = written(template_nodes(read), "template-nodes")

    @F.pandas_udf("array<int>")
    def remaining(above: pd.Series, path: pd.Series, inside: pd.Series, main: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([remaining_blocks(*(x.tolist() for x in lists), frozenset(() if paths is None else paths.tolist()))
                          for *lists, paths in zip(above, path, inside, main, low)], dtype=object)

    chosen = read.join(low, "host", "left").select(
        "page_id", "url", "block", remaining("above", "path", "inside", "main", "low").alias("left"))
    text = F.array_join(F.transform("left", lambda i: F.get("block", i)), "\n\n")
    return chosen.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
