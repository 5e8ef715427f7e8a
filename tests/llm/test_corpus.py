"""Corpus operators against brute force on small, odd tables that the tests build."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from tunestack.llm import exact_dedup, language_model, packing, page_text, quality, sharding, simhash
from tunestack.llm import sentencepieces, substring_dedup, warc
from tunestack.llm.tokenizer_files import tokenizer_file

# Texts made up for the tests: nulls, blanks, repeats, noise and other scripts.
BASE = "the quick fox was in a house of red stones and it had no door for long years so we left it there "
TEXTS = [None, "", " \n ", "A b", "a B", "a b", BASE, BASE.upper(), BASE + "now", BASE * 30, "x" * 900, "ab" * 450,
         "É été 日本 🙂  two  spaces\n\ttabs", "menu | home | shop | cart | help", "## %% $$ && word " * 9,
         "go go go go go go now now now now now now " * 3, BASE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "a b", "x"), (3, "A b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, row_no string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_groups(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    got = exact_dedup.exact_groups(docs, keep="largest").collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    expected = {(i, max(x for x in g if x is not None), len(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_quality_figures(docs):
    for r in quality.judge(docs).collect():
        w = words(r.text)
        runs = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.quality.n_words, r.quality.word_chars, r.quality.n_repeat_words) == (
            len(w), sum(map(len, w)), len(covered))
    assert {r.text for r in quality.keep_good(docs).collect()} == {BASE, BASE.upper(), BASE + "now"}


def test_stuttering_lines_go_without_any_symbols(spark):
    # Made up: five of eight words are in lines that stutter, and over a third of all words differ.
    good = " ".join(f"word{i}" for i in range(75))
    text = "\n".join([good, *[f"go{i} go{i} go{i} go{i} on{i}" for i in range(25)]])
    judged = quality.judge(spark.createDataFrame([(text,)], "text string")).first().quality
    assert judged.clean_text == good and judged.n_words == 200


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, simhash.simhash(r.text, 3) & (2**64 - 1)) for r in docs.collect()]
    label = {f: min(i for i, g in rows if g == f and i is not None) for _, f in rows}
    for _ in rows:
        for a in label:
            label[a] = min(label[b] for b in label if (a ^ b).bit_count() <= 3)
    expected = {(i, f"{f:016x}", label[f]) for i, f in rows}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected


def test_crowded_fingerprints_are_linked(spark):
    random = np.random.default_rng(5)
    found = {0}
    while len(found) < 400:
        found.add(sum(1 << int(b) for b in random.choice(12, 3, replace=False)) ^ (1 << int(random.integers(40))))
    values = sorted(found)
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    root = dict(simhash.components(simhash._links(nodes, 3)).collect())
    label = list(range(len(values)))
    changed = True
    while changed:
        new = [min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 3) for a in values]
        changed, label = new != label, new
    assert [root.get(i, i) for i in range(len(values))] == label


@pytest.mark.parametrize("crowded", [0, substring_dedup.CROWDED])
def test_repeated_strings_equal_brute_force(docs, crowded, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    length = 40
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = set()
    for i, t in rows:
        gone = {j for s in range(len(t) - length + 1) if seen[t[s:s + length]] > 1 for j in range(s, s + length)}
        kept = bytes(c for j, c in enumerate(t) if j not in gone)
        expected.add((i, len(t), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in substring_dedup.repeats_report(docs, length).collect()} == expected


def test_pipeline_cuts_every_repeated_run_of_over_50_words(spark):
    # Made-up texts of short words: the shared runs have under 400 bytes, two of them over 50 words.
    random = np.random.default_rng(3)
    some = lambda n: ["".join(random.choice(list("abcdefgh"), 3)) for _ in range(n)]
    shared = [some(n) for n in (50, 51, 90)]
    lists = [some(30) + run + some(k) for run in shared for k in (0, 20, 70)] + [shared[1] + shared[0], some(60)]
    texts = [(" ", "\n", " \t")[i % 3].join(w) for i, w in enumerate(lists)] + ["文" * 140 + "一", "二" + "文" * 140]
    seen = collections.Counter(tuple(w[i:i + 51]) for w in lists for i in range(len(w) - 50))
    expected = []
    for w in lists:
        gone = {j for i in range(len(w) - 50) if seen[tuple(w[i:i + 51])] > 1 for j in range(i, i + 51)}
        expected.append([x for j, x in enumerate(w) if j not in gone])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = corpus_pipeline.repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text.split() for r in got] == [*expected, ["一"], ["二"]]


def test_sentencepiece_round_trip(docs):
    model = tokenizer_file(None, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [r.text or "" for r in docs.collect()]
    got = sentencepieces.decode(sentencepieces.encode(docs, model), model).collect()
    assert [list(r.ids) for r in got] == library.encode(texts)
    assert [r.text for r in got] == library.decode(library.encode(texts))


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, tokenizer_file(None, "byte_bpe_50k.json"), capacity=64).collect()
    total = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r.length for r in got) == total
    places = collections.defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(places) <= total // 64 + 2


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/x y", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "u", ""), (0, "u", None),
            (5, "u", "<p>é\r\n\r\nWARC/1.1\r\n"), (None, "u", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    records = warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/warc"), "payload").collect()
    number = lambda uri: uri and (uri.removeprefix("urn:record:") or None)
    got = {(number(r.record_id), bytes(r.payload).decode(), r.record_type, number(r.refers_to)) for r in records}
    text = rows[0][2]
    assert got == {("1", text, "response", None), ("5", text, "revisit", "1"), ("0", "", "response", None),
                   ("2", "", "revisit", "0"), ("3", "", "revisit", "0"), (None, "z", "response", None)}


def test_class_model_beats_word_counts_on_held_out_texts(spark, small_dir):
    scores = language_model.language_model_job(spark, small_dir).where("held_out")
    better = scores.selectExpr("avg(cast(score > base_score as int))").first()[0]
    assert better > 0.9


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    # Made-up sentences.  All endings are alike, and the last 100 nouns and verbs are rare.
    random = np.random.default_rng(4)
    nouns, verbs = ([f"{kind}{i}xyz" for i in range(700)] for kind in "nv")
    pick = lambda x: x[int(random.integers(600) if random.random() < 0.95 else random.integers(600, 700))]
    rows = [(i, " ".join(f"the {pick(nouns)} will {pick(verbs)} now" for _ in range(40))) for i in range(400)]
    held_out = [i for i in range(1000, 1400) if zlib.crc32(str(i).encode()) % 5 == 1]
    for i, k in zip(held_out, range(600, 660)):
        a, b = (nouns[k], verbs[k]) if k % 2 else (verbs[k], nouns[k])
        rows.append((i, f"the {a} will {b} now"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    right, wrong = ([scores[i] for i, k in zip(held_out, range(600, 660)) if k % 2 == x] for x in (1, 0))
    assert np.mean(right) > np.mean(wrong) + 1
    # Words that are looked up by a join fare no differently.
    monkeypatch.setattr(language_model, "LISTED", 1100)
    assert {r.doc_id: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(scores)


def test_page_text_and_site_template(spark):
    page = ("<html><body><nav>menu</nav><div class=legal><p>Same words on all pages</div>"
            "<div class=text><h1>T&amp;{0}</h1><p>one  <b>two</b>\n{0}<br>x<p>three</div><footer>f</footer>")
    pages = spark.createDataFrame([(i, f"http://s.example/{i}", page.format(i)) for i in range(12)]
                                  + [(99, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {**{i: f"T&{i}\n\none two {i} x\n\nthree" for i in range(12)}, 99: ""}


def test_copies_of_a_page_are_no_template(spark):
    page = "<html><body><div class=text><h1>Title {0}</h1><p>words of {0}</div>"
    # Made up: a site of copies alone, one of mostly copies, and one page with many equal lines.
    sites = {"copies": [0] * 12, "mixed": [0] * 90 + list(range(1, 11))}
    rows = [(f"http://{site}.example/{i}", page.format(n))
            for site, numbers in sites.items() for i, n in enumerate(numbers)]
    rows.append(("http://single.example/", "<html><body><div>" + "<p>la la</p>" * 9))
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    got = [r.text for r in page_text.extract_text(pages).orderBy("page_id").collect()]
    expected = [f"Title {n}\n\nwords of {n}" for numbers in sites.values() for n in numbers]
    assert got == [*expected, "\n\n".join(["la la"] * 9)]


def test_shards_fit(docs):
    got = sharding.assign_shards(docs, 1000).collect()
    sizes = collections.defaultdict(list)
    for r in got:
        sizes[r.shard].append(r.n_bytes)
        assert r.shard_bytes >= r.n_bytes
    assert len(got) == docs.count()
    assert all(sum(x) <= 1000 or len(x) == 1 for x in sizes.values())


def test_empty_tables(docs):
    none = docs.limit(0)
    model = tokenizer_file(None, "piece_bpe_32k.model")
    ranks = tokenizer_file(None, "byte_bpe_50k.json")
    for result in (exact_dedup.exact_groups(none), quality.judge(none), simhash.near_duplicates(none),
                   substring_dedup.repeats_report(none), sentencepieces.encode(none, model),
                   packing.pack_documents(none, ranks), sharding.assign_shards(none, 10),
                   language_model.score_texts(none)):
        assert result.count() == 0


def test_packed_ids_equal_the_library():
    from tokenizers import Tokenizer

    definition = tokenizer_file(None, "byte_bpe_50k.json")
    own, library = packing.ByteTokenizer(definition), Tokenizer.from_str(definition.decode())
    # Made up for the test: a special string, and white space longer than one library can take.
    odd = ["<|endoftext|>", "a<|endoftext|> b <|endoftext", " " * 2_000_000 + "x", "\n \t" * 50_000, "it's 1234  \n\nÉté 日本🙂"]
    for text in [t or "" for t in TEXTS] + odd:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_written_shards_hold_every_row(spark, docs, scratch):
    sharding.write_shards(docs, 1000, f"{scratch}/shards")
    found = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(repr, found.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    sizes = found.selectExpr("shard", "octet_length(coalesce(text, '')) n").groupBy("shard").agg({"n": "sum", "*": "count"})
    assert all(r["sum(n)"] <= 1000 or r["count(1)"] == 1 for r in sizes.collect())
