"""A manifest of a table as a tree of digests, with a proof for every row.

Rows are the leaves.  Within a tree, runs of neighbouring nodes become the digest of
their joined digests, level by level, until one node remains.  Only every few levels
are stored.  To extract proofs, each stored node's descendants down to the next
stored level (an aligned subtree of bounded size) are brought together, the levels
between are computed anew, the siblings on the way up are emitted and the rest is
dropped.  So storage stays near that of the leaves, and no task sees more than a
subtree, however many rows one tree has.

Digests are SHA-256 in lower-case hexadecimal, and are joined as text.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.llm.store import written

STEP = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A column's part of a leaf: its length in bytes, a colon and the value, or ``-`` for null."""
    plain = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(plain).cast("string"), F.lit(":"), plain), F.lit("-"))


def placed(nodes: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """``nodes`` with ``pos``, their place in their ``tree`` by ``order``, and ``total``, the tree's nodes.

    Sorted by ranges, so that a large tree spreads over many tasks; each range's rows
    are counted by tree, and only those counts are summed up across ranges.  Rows equal
    in ``order`` are placed by their digest, which leaves the tree the same.
    """
    keys = ["tree", *order, "digest"]
    # The upper bits of this number are the range, the lower ones the place in it.
    ranged = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("row", F.monotonically_increasing_id()), f"{purpose}-order")
    part = F.shiftright("row", 33).alias("part")
    counts = ranged.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("tree").orderBy("part")
    starts = counts.select(
        "tree", "part", "first_row", F.sum("n").over(Window.partitionBy("tree")).alias("total"),
        (F.sum("n").over(earlier) - F.col("n")).alias("skipped"))
    return (ranged.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("pos", F.col("row") - F.col("first_row") + F.col("skipped"))
            .drop("row", "part", "first_row", "skipped"))


@dataclass
class Forest:
    """Stored levels of one or more trees, the leaves first.

    Each has ``tree, pos, total, digest`` and the leaves their ``payload``; ``total``
    is the number of the tree's nodes on that level.
    """
    levels: list[DataFrame]
    fanout: int
    depth: int

    def roots(self) -> DataFrame:
        """``tree, digest`` of each tree's last node."""
        tops = [level.filter("total = 1").select("tree", "digest") for level in self.levels]
        found = tops[0]
        for top in tops[1:]:
            found = found.unionByName(top)
        return found


def _subtrees(level: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Nodes of a stored level by the stored node above them, with the levels between.

    ``level_0`` has the digests of this level, ``level_1`` those of the next one, up to
    the stored node itself.  A tree that is complete earlier repeats its last node.
    """
    above = F.floor(F.col("pos") / fanout ** depth)
    groups = (level.filter("total > 1").groupBy("tree", above.alias("above"))
              .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(
                  F.struct("pos", "digest", "payload"))).alias("nodes")))
    groups = groups.withColumn("level_0", F.col("nodes.digest"))
    for i in range(1, depth + 1):
        below = F.col(f"level_{i - 1}")
        groups = groups.withColumn(f"level_{i}", F.when(
            F.col("total") > fanout ** (i - 1), _parents(below, fanout)).otherwise(below))
    return groups


def _parents(digests: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(digests) / fanout).cast("int") - 1)
    return F.transform(runs, lambda k: F.sha2(
        F.array_join(F.slice(digests, k * fanout + 1, F.lit(fanout)), ""), 256))


def build(leaves: DataFrame, purpose: str, fanout: int = 16, depth: int = 2) -> Forest:
    """Trees over ``leaves`` (``tree, pos, total, digest, payload``), storing every ``depth``-th level."""
    levels = [written(leaves.select("tree", "pos", "total", "digest", "payload"), f"{purpose}-leaves")]
    payload = leaves.schema["payload"].dataType
    while levels[-1].filter("total > 1").limit(1).count():
        up = _subtrees(levels[-1], fanout, depth).select(
            "tree", F.col("above").alias("pos"), F.ceil(F.col("total") / fanout ** depth).alias("total"),
            F.col(f"level_{depth}")[0].alias("digest"), F.lit(None).cast(payload).alias("payload"))
        levels.append(written(up, f"{purpose}-level"))
    return Forest(levels, fanout, depth)


def proofs(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """``tree, digest, payload, root, proof`` of every leaf; ``root`` is its tree's last node.

    ``proof`` has a step per level up to the root: the digests of the node's siblings
    before and after it, each joined.  ``above`` (``tree, proof``) has the steps that
    follow a tree's root, where the roots are leaves of another tree.
    """
    fanout, depth = forest.fanout, forest.depth
    found: DataFrame | None = None
    for level in reversed(forest.levels):
        tops = level.filter("total = 1")
        tops = tops.withColumn("proof", F.array().cast(STEP)) if above is None else tops.join(above, "tree")
        tops = tops.select("tree", "pos", "digest", "payload", F.col("digest").alias("root"), "proof")
        if found is None:
            found = tops
            continue
        upper = found.select("tree", F.col("pos").alias("above"), "root", "proof")
        nodes = _subtrees(level, fanout, depth).join(upper, ["tree", "above"]).withColumn("at", F.lit(0))
        for i in range(depth - 1, -1, -1):
            nodes = _descended(nodes, i, fanout)
        node = F.col("nodes")[F.col("at")]
        found = nodes.select("tree", node["pos"].alias("pos"), node["digest"].alias("digest"),
                             node["payload"].alias("payload"), "root", "proof").unionByName(tops)
    return found.drop("pos")


def _descended(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Replaces each node, number ``at`` of its run, by its own run on ``level``, with their proofs.

    The arrays of lower levels, and the leaves, shrink to the node's descendants.
    """
    def part(name: str, below: int) -> Column:
        width = fanout ** below
        return F.slice(name, F.col("at") * width + 1, F.lit(width)).alias(name)

    nodes = nodes.select(
        "tree", "total", "root", "proof", part("nodes", level + 1),
        *[part(f"level_{i}", level + 1 - i) for i in range(level + 1)])
    run = f"level_{level}"
    nodes = nodes.select("*", F.explode(F.sequence(F.lit(0), F.size(run) - 1)).alias("at"))
    step = F.struct(F.array_join(F.slice(run, F.lit(1), F.col("at")), "").alias("before"),
                    F.array_join(F.slice(run, F.col("at") + 2, F.lit(fanout)), "").alias("after"))
    # A tree that is complete on this level has no siblings here.
    return nodes.withColumn("proof", F.when(F.col("total") <= fanout ** level, F.col("proof")).otherwise(
        F.concat(F.array(step), "proof"))).drop(run)


def siblings(proof: str | Column = "proof") -> Column:
    """All digests of a proof, joined in order."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def merkle_job(spark: SparkSession, data_dir: str, fanout: int = 16) -> DataFrame:
    """A tree of each source's documents, a tree of the sources, and each document's proof.

    The proof of every fifth document, by the checksum of its id, is tried with a text
    whose capitals A-Z were lowered, which shows that verification finds a change.
    Documents equal in all columns are separate leaves.  An empty table has no rows here.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = [field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        digest(*fields, field(F.col("text"))).alias("digest"),
        F.when(changed, digest(*fields, field(lowered))).alias("altered"))
    rows = placed(leaves, ["doc_id"], "merkle").withColumn("payload", F.struct("doc_id", "altered"))
    documents = build(rows, "merkle", fanout)
    roots = documents.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = build(placed(roots, ["source"], "merkle-sources").withColumn("payload", F.struct("source")),
                    "merkle-sources", fanout)
    top = sources.roots().first()
    root = F.lit(top.digest if top else None).cast("string")
    above = proofs(sources).select(F.col("payload.source").alias("tree"), "proof")
    found = proofs(documents, above).withColumn(
        "folded_root", folded(F.coalesce("payload.altered", "digest")))
    return found.select(
        "payload.doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), root.alias("root"),
        F.sha2(siblings(), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == root).alias("verified"))
