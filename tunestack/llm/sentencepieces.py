"""Exact encoding and decoding with merge-type SentencePiece models, by backtracking.

The merges of a model are not replayed over whole texts.  From each position the
longest piece is tried first (an Aho-Corasick automaton finds all pieces of a word
at once); a piece may follow another only if merging the two pieces' characters
gives back just these two.  Where no piece fits, the position is marked as failed
and the piece before it gives way to a shorter one.  Merges never cross from a word
into the space after it, so words are encoded one by one and remembered.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.tokenizer_files import tokenizer_file

SPACE = "▁"
#: Entries of a memo before it starts anew, and the longest word it takes.
MEMO_ENTRIES, MEMO_CHARS = 1 << 17, 64
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class Memo(dict):
    """Remembers results.  When full, it starts anew and takes over what is used again soon."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.earlier = compute, {}

    def __missing__(self, key):
        found = self.earlier.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.earlier = dict(self)
                self.clear()
            self[key] = found
        return found


def piece_bytes(library: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in a decoded text; control pieces stand for nothing."""
    found = []
    for i, name in enumerate(library.id_to_piece(list(range(library.get_piece_size())))):
        if library.is_control(i) or library.is_unknown(i):
            found.append(b"")
        else:
            found.append(bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace(SPACE, " ").encode())
    return found


class PieceCodec:
    """Encoder for one model, given as the bytes of its file.

    The model must be of merge type with byte fallback, a leading dummy space and
    no rewriting of characters; its pieces have spaces at their start only.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        names = library.id_to_piece(list(range(size)))
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        plain = [i for i in range(size) if not special[i] and not library.is_byte(i)]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces with a space after another character are not supported")
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: library.get_score(i) for i in plain}
        self.pieces = ahocorasick.Automaton()
        for name in self.ids:
            self.pieces.add_word(name, len(name))
        self.pieces.make_automaton()
        self.fits = Memo(self.may_follow)
        self.shorter: dict[str, str | None] = {}
        self.words = Memo(self.word_ids)

    def merged(self, text: str) -> list[str]:
        """The merges themselves: the best-scored neighbours first, the leftmost of equals."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(queue, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def may_follow(self, pieces: tuple[str, str]) -> bool:
        """Whether merging the two pieces' characters keeps their boundary (the first may be empty)."""
        return self.merged("".join(pieces)) == [p for p in pieces if p]

    def next_shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` starts with, down to its first character."""
        if piece not in self.shorter:
            self.shorter[piece] = next(
                (piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), None)
        return self.shorter[piece]

    def split(self, word: str) -> list[str]:
        """Pieces of a word; a character that the model lacks stands for itself."""
        longest = [1] * len(word)
        for end, length in self.pieces.iter(word):  # ends rise, so a longer piece comes later
            longest[end - length + 1] = length
        size, fits = len(word), self.fits
        failed = bytearray(size + 1)
        found, last, at = [], "", 0
        piece: str | None = word[:longest[0]]
        while at < size:
            while piece:
                if not failed[at + len(piece)] and fits[last, piece]:
                    break
                piece = self.next_shorter(piece)
            if piece:
                found.append(piece)
                last = piece
                at += len(piece)
                piece = word[at:at + longest[at]] if at < size else None
            else:
                failed[at] = 1
                piece = found.pop()
                last = found[-1] if found else ""
                at -= len(piece)
        return found

    def word_ids(self, word: str) -> bytes:
        """Ids of one word with its leading spaces, as 32-bit integers."""
        # Pieces of several spaces share one score, so only the merges decide there.
        pieces = self.merged(word) if word.startswith(SPACE * 2) else self.split(word)
        try:
            ids = [self.ids[p] for p in pieces]
        except KeyError:
            ids = [i for p in pieces for i in (
                [self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        spaced = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(spaced))), np.int32)


class PieceDecoder:
    """The decoder alone, which needs far less memory than the encoder."""

    def __init__(self, model: bytes):
        self.bytes_of = piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=model))

    def decode(self, ids: np.ndarray) -> str:
        """The text without its leading dummy space; bytes that are no UTF-8 become U+FFFD."""
        joined = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that words stay remembered between batches."""
    return PieceCodec(model)


@lru_cache(maxsize=1)
def decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` (array of int) of every row; null and empty texts have no ids.

    Rows stay as they are, repeated or without an id; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            ids = [own.encode(t.as_py() or "") for t in batch.column(1)]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(starts), values)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with a column ``text`` decoded from ``ids``; no or null ids give an empty text."""
    @F.pandas_udf("string")
    def text(ids):
        own = decoder(model)
        return ids.map(lambda x: "" if x is None else own.decode(x))

    return tokens.withColumn("text", text("ids"))


def sentencepiece_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and digest of the text decoded from them."""
    model = tokenizer_file(model_path, "piece_bpe_32k.model")
    tokens = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return decode(tokens, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
