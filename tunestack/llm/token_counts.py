"""Exact token counts of every prefix of a text, by dynamic programming.

For a merge-based vocabulary with word ends, one pass over a word finds the last
token of each of its prefixes: the token that fits behind the tokens already known
for the text before it, where two tokens fit if merging their characters gives
back just these two.  A prefix then has one token more than that earlier prefix.
Counts add up over the words, so one row of numbers per text tells its length in
tokens, where to cut it for a budget, and how many tokens any part up to a
character takes, without encoding again.

Prefixes are those of the text in composed form (NFC), which is what the tokenizer
reads; most texts are in that form already.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tunestack.llm.tokenizer_files import tokenizer_file

END = "</w>"
#: Entries of a memo before it starts anew, and the longest word it takes.
MEMO_ENTRIES, MEMO_CHARS = 1 << 17, 64
PAIR_ENTRIES = 1 << 18
#: Counts in one batch of results.
BATCH_COUNTS = 1 << 20
SPACES = "\t\n\v\f\r \x85\xa0"
#: Words of a lower-case Latin-1 text, as the vocabulary's own rule splits it, each with
#: one space before it, and other white space.
LATIN_PIECES = regex.compile(
    r" ?(?:'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r \x85\xa0\p{L}\p{N}]+)|[\t-\r \x85\xa0]")


class Pairs(dict):
    """Remembers which tokens may be neighbours; a pair is ``first * size + second``."""

    def __init__(self, fit: Callable[[int, int], bool], size: int):
        super().__init__()
        self.fit, self.size = fit, size

    def __missing__(self, pair: int) -> bool:
        if len(self) >= PAIR_ENTRIES:
            self.clear()
        self[pair] = keeps = self.fit(*divmod(pair, self.size))
        return keeps


def as_bytes(token: str) -> str:
    """A token with one character per byte, of the same value.

    Byte-level vocabularies write printable Latin-1 characters as they are, and the
    other bytes, in order, as the characters from 256 on.
    """
    return token.translate(OTHER_BYTES)


OTHER_BYTES = {256 + i: byte for i, byte in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173))}


class PrefixCounter(dict):
    """Counts for one vocabulary, given as the bytes of its JSON file.

    The vocabulary must lower-case composed text, drop white space and mark word
    ends; each of its tokens comes from one merge of earlier ones.  As a dictionary,
    it remembers for each word by how much the count changes with each character.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        model = json.loads(definition)["model"]
        vocabulary, merges = model["vocab"], model["merges"]
        if model["end_of_word_suffix"] != END:
            raise ValueError("the vocabulary does not mark word ends")
        self.library = Tokenizer.from_str(definition.decode())
        self.composed, self.lowered = normalizers.NFC(), normalizers.Lowercase()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.size = len(vocabulary)
        #: Rank of each token's merge (-1: a single byte) and the tokens that it joins.
        self.made, self.left, self.right = [-1] * self.size, [-1] * self.size, [-1] * self.size
        self.ranks: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            first, second, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if self.made[both] >= 0 or rank <= max(self.made[first], self.made[second]):
                raise ValueError("the merges do not build each token once, from earlier ones")
            self.made[both], self.left[both], self.right[both] = rank, first, second
            self.ranks[first * self.size + second] = rank
        whole = [True] * self.size  # whether a token's own characters merge into it
        for left, right in merges:
            both = vocabulary[left + right]
            first, second = self.left[both], self.right[both]
            whole[both] = whole[first] and whole[second] and self.fit(first, second, self.made[both])
        self.pairs = Pairs(self.fit, self.size)
        self.earlier: dict[str, bytes] = {}
        self.tokens = ahocorasick.Automaton()
        inner = {t: i for t, i in vocabulary.items() if whole[i] and not t.endswith(END)}
        final = {t.removesuffix(END): i for t, i in vocabulary.items() if whole[i] and t.endswith(END)}
        for name in inner.keys() | final.keys():
            self.tokens.add_word(as_bytes(name), (len(name), inner.get(name, -1), final.get(name, -1)))
        self.tokens.make_automaton()

    def fit(self, first: int, second: int, limit: int | None = None) -> bool:
        """Whether two neighbouring tokens stay apart (before the merge of rank ``limit``).

        Undoes their merges at the boundary, latest first.  A pair that met there
        would have merged if its rank comes before that of the merge just undone, or
        equals it where that merge lies to the right: of equals, the leftmost is first.
        """
        made, ranks, size = self.made, self.ranks, self.size
        before = len(ranks) if limit is None else limit
        while True:
            if ranks.get(first * size + second, before) < before:
                return False
            if made[first] > made[second]:
                before, first = made[first], self.right[first]
            elif made[second] >= 0:
                before, second = made[second] + 1, self.left[second]
            else:
                return True

    def word_counts(self, symbols: str) -> list[int]:
        """Tokens of each prefix of a word as a word of its own; one symbol stands for a byte."""
        last = [-1] * (len(symbols) + 1)
        inner = [0] * (len(symbols) + 1)  # tokens of the prefix where the word goes on
        ended = [0] * (len(symbols) + 1)
        pairs, size = self.pairs, self.size
        for at, (length, token, final) in self.tokens.iter(symbols):
            end = at + 1
            start = end - length
            if not start:
                if token >= 0:
                    last[end], inner[end] = token, 1
                if final >= 0:
                    ended[end] = 1
                continue
            before = last[start] * size
            if token >= 0 and not inner[end] and pairs[before + token]:
                last[end], inner[end] = token, inner[start] + 1
            if final >= 0 and not ended[end] and pairs[before + final]:
                ended[end] = inner[start] + 1
        return ended

    def __missing__(self, piece: str) -> bytes:
        """Change of the count with each character of a piece: white space, a word, or both."""
        found = self.earlier.get(piece)
        if found is None:
            word = piece.lstrip(SPACES)
            change = self.word_change(word) if word else array("i")
            found = bytes(4 * (len(piece) - len(word))) + change.tobytes()
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:  # what is used again soon is taken over from here
                self.earlier = dict(self)
                self.clear()
            self[piece] = found
        return found

    def word_change(self, word: str) -> array:
        counts = self.word_counts(word.encode().decode("latin-1"))
        if not word.isascii():
            counts = [counts[i] for i in accumulate((len(c.encode()) for c in word), initial=0)]
        if len(word) == 3 and word[0] == "'" and word[1].isalpha():
            counts[2] = counts[1] + self.word_counts(word[1])[1]  # a cut ending such as 'r is two words
        return array("i", map(sub, counts[1:], counts))

    def pieces(self, text: str) -> list[str]:
        """Words and white space of a lower-case text, in order and without a gap."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:  # the library knows which characters its own tables call letters
            found, done = [], 0
            for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text):
                found += [" " * (start - done), text[start:end]] if start > done else [text[start:end]]
                done = end
            return found + [" " * (len(text) - done)] if done < len(text) else found
        return LATIN_PIECES.findall(text)

    def plain_counts(self, text: str) -> np.ndarray:
        """Counts of a composed text in which no string is special."""
        lower = self.lowered.normalize_str(text) if not text.isascii() else text.lower()
        change = b"".join(map(self.__getitem__, self.pieces(lower)))
        counts = np.concatenate([np.zeros(1, np.int32), np.cumsum(np.frombuffer(change, np.int32), dtype=np.int32)])
        if len(lower) != len(text):  # some capitals have two characters in lower case
            counts = counts[np.cumsum([0] + [len(self.lowered.normalize_str(c)) for c in text])]
        return counts

    def compose(self, text: str) -> str:
        return text if text.isascii() else self.composed.normalize_str(text)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of each prefix of a composed text, from the empty one to the whole."""
        parts = self.special.split(text) if self.special else [text]
        found, total = [np.zeros(1, np.int32)], 0
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            # A special string counts as plain text until its last character is there.
            plain = self.plain_counts(parts[i] + special[:-1]) + total
            found.append(plain[1:])
            total = int(plain[len(parts[i])])
            if special:
                total += 1
                found.append(np.array([total], np.int32))
        return np.concatenate(found)


@lru_cache(maxsize=1)
def counter(definition: bytes) -> PrefixCounter:
    """One counter per Python worker, so that words stay remembered between batches."""
    return PrefixCounter(definition)


def prefix_counts(docs: DataFrame, definition: bytes, id_col: str = "doc_id", text_col: str = "text",
                  with_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, counts`` of every row: tokens of the first 0, 1, 2, ... characters.

    ``n_bytes`` is the size of the text in UTF-8.  ``with_text`` adds ``text``, the
    composed text whose characters the counts follow.  Null and empty texts have no
    bytes and one count, 0.  Rows stay as they are, repeated or without an id; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, counts array<int>"
              + (", text string" if with_text else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(definition)
        for batch in batches:
            start, size, texts, counts = 0, 0, [], []
            for at, text in enumerate(batch.column(1), 1):
                composed = own.compose(text.as_py())
                texts.append(composed if with_text else None)
                counts.append(own.counts(composed))
                size += len(composed)
                if size < BATCH_COUNTS and at < batch.num_rows:
                    continue
                done = batch.slice(start, at - start)
                ends = np.cumsum([0] + [len(c) for c in counts], dtype=np.int32)
                columns = [done.column(0), pc.binary_length(done.column(1)).cast(pa.int64()),
                           pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * with_text,
                                                 ["doc_id", "n_bytes", "counts"] + ["text"] * with_text)
                start, size, texts, counts = at, 0, [], []

    return rows.mapInArrow(run, schema)


def token_count(counts: str | Column = "counts") -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1).cast("long")


def longest_prefix(budget: int, counts: str | Column = "counts") -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    within = F.transform(counts, lambda count, at: F.when(count <= budget, at))
    return F.array_max(within).cast("long")


def token_counts_job(spark: SparkSession, data_dir: str, definition_path: str | None = None,
                     limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = prefix_counts(docs, tokenizer_file(definition_path, "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", token_count().alias("n_tokens"),
                         (token_count() > limit).alias("over_limit"))
