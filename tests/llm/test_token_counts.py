"""Counts of every prefix against the tokenizer library itself."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from tunestack.llm.token_counts import PrefixCounter, longest_prefix, prefix_counts, token_count, token_counts_job
from tunestack.llm.tokenizer_files import tokenizer_file

# Made up for the test: contractions, marks, special strings, capitals that grow in lower case.
ODD = ["", " ", "a", "Don't we're'll 'r 'rest '' !'s", "été İstanbul ΣΑΣ ß Å",
       "<|endoftext|>a<|startoftext|><|endof x!<|endoftext|>!", "你好 мир 🎵🎶 ½ ٣", "a\x85b\xa0c\x1cd\x1fe f　g\x0b",
       "".join(map(chr, range(1, 600))), "a" * 130]


@pytest.fixture(scope="module")
def definition() -> bytes:
    return tokenizer_file(None, "word_bpe_49k.json")


def test_counts_of_all_prefixes_equal_the_library(definition):
    own, library = PrefixCounter(definition), Tokenizer.from_str(definition.decode())
    letters = random.Random(3)
    for text in ODD + ["".join(letters.choice("ab'st rlevdm!<é1 \n") for _ in range(40)) for _ in range(60)]:
        text = own.compose(text)
        assert own.counts(text).tolist() == [len(library.encode(text[:n]).ids) for n in range(len(text) + 1)], text


def test_very_long_text(definition):
    # Made up for the test: one long word and many short ones.
    text = "ab" * 20_000 + " so it goes" * 20_000
    library = Tokenizer.from_str(definition.decode())
    assert PrefixCounter(definition).counts(text)[-1] == len(library.encode(text).ids)


def test_budgets_are_answered_from_stored_counts(spark, definition):
    rows = [(i, text, "clash") for i, text in enumerate(ODD)] + [(2, "a", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts string")
    counts = prefix_counts(docs, definition, with_text=True)
    library = Tokenizer.from_str(definition.decode())
    found = counts.select("*", token_count().alias("n"), longest_prefix(5).alias("cut")).collect()
    assert len(found) == len(rows)
    for row in found:
        fits = [n for n in range(len(row.text) + 1) if len(library.encode(row.text[:n]).ids) <= 5]
        assert row.n == len(library.encode(row.text).ids) and row.cut == fits[-1]
    assert prefix_counts(docs.limit(0), definition).count() == 0


def test_job_counts_whole_documents(spark, odd_dir, definition):
    library = Tokenizer.from_str(definition.decode())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in token_counts_job(spark, odd_dir, limit=100).collect():
        n = len(library.encode(texts[row.doc_id]).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 100)
