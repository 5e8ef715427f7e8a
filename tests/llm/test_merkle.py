"""Digest trees and proofs against a plain computation in one process."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tunestack.llm.merkle import build, folded, merkle_job, placed, proofs


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it on every level."""
    nodes, steps, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    steps[leaf].append(("".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])))
        under = [[leaf for at in run for leaf in under[at]] for run in runs]
        nodes = [joined(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_trees_of_all_sizes(spark, depth):
    sizes = [1, 2, 3, 4, 9, 10, 27, 28, 82, 250]
    rows = [(str(n), i, joined(str(n), str(i))) for n in sizes for i in range(n)]
    nodes = placed(spark.createDataFrame(rows, "tree string, place int, digest string"), ["place"], "test")
    forest = build(nodes.withColumn("payload", F.struct("place")), "test", fanout=3, depth=depth)
    found = {(r.tree, r.payload.place): r for r in
             proofs(forest).withColumn("folded", folded(F.col("digest"))).collect()}
    assert len(found) == len(rows)
    for n in sizes:
        root, steps = plain_tree([joined(str(n), str(i)) for i in range(n)], 3)
        for i in range(n):
            row = found[str(n), i]
            assert (row.root, row.folded) == (root, root)
            assert [tuple(s) for s in row.proof] == steps[i]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_equals_plain_computation(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir

    def leaf(row, text):
        values = (row.doc_id, row.source, row.lang, row.n_chars, text)
        return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    sources: dict = {}
    for row in sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect(), key=lambda r: r.doc_id):
        sources.setdefault((row.source is not None, (row.source or "").encode()), []).append(row)
    order = sorted(sources)
    trees = {key: plain_tree([leaf(r, r.text) for r in sources[key]], 16) for key in order}
    root, upper = plain_tree([trees[key][0] for key in order], 16)
    found = {r.doc_id: tuple(r)[1:] for r in merkle_job(spark, data_dir).collect()}
    assert len(found) == sum(map(len, sources.values()))
    for key, above in zip(order, upper):
        for row, own in zip(sources[key], trees[key][1]):
            text = row.text
            if text is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf(row, text)
            for before, after in own + above:
                node = joined(before, node, after)
            proof = joined(*[before + after for before, after in own + above])
            assert found[row.doc_id] == (leaf(row, row.text), trees[key][0], root, proof, node, node == root)


def test_equal_rows_and_an_empty_table(spark, scratch):
    rows = [(1, "A", None, "x", None)] * 3 + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    found = merkle_job(spark, f"{scratch}/some").collect()
    assert len(found) == 5 and len({r.leaf for r in found}) == 2 and len({r.root for r in found}) == 1
    assert merkle_job(spark, f"{scratch}/none").count() == 0
