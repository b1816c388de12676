"""SentencePiece encoding of merge type with seeded dropout, and lossless decoding.

A merge-type vocabulary joins neighbouring symbols, best score first, until no pair is in
it. The agenda holds the candidate merges. With dropout, the candidate whose turn it is gets
skipped when a hash of the seed, the document, its copy, the word's place in it and the turn
falls under the rate. So a word breaks up anew wherever it stands, while a rerun repeats itself.

Merges never cross the start of a word, so each distinct word is encoded once without dropout.
These ids hold wherever none of their merges is skipped; the other places are encoded one by
one. Words of a length go through the agenda together, as rows of an array.

Characters outside the vocabulary fall back to bytes. So does the space mark itself where a
text contains it, which a plain encoder would turn into a space. Null and empty texts have no
ids.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlake.llm.text import portions, whole_text

SPACE = "▁"
LITERAL = "\udfff"  # stands for a space mark of the text itself; no valid text has this code
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
DROPOUT = 0.1
ROW_LENGTH = 48  # longer words go through a heap one by one
CACHED_WORDS = 120_000
NONE = np.int64(1) << 40


class Vocabulary:
    """Pieces, and for each pair of symbols the rank and result of its merge."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(n)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.text = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special, strict=True)]
        for byte, i in enumerate(self.byte_ids):
            self.text[i] = bytes([byte])
        ids = {p: i for i, (p, s) in enumerate(zip(pieces, special, strict=True)) if not s}
        # Symbols: pieces by their id, then characters that occur in pieces only.
        symbols = dict(ids)
        for char in sorted({c for p in ids for c in p} - set(ids)):
            symbols[char] = n + len(symbols) - len(ids)
        self.first_foreign = n + len(symbols) - len(ids)
        self.n_pieces = n
        self.char_symbol = np.arange(0x110000, dtype=np.int64) + self.first_foreign
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.char_symbol[ord(piece)] = symbol
        self.chars = {symbol: piece for piece, symbol in symbols.items() if symbol >= n}
        order = sorted((i for p, i in ids.items() if len(p) > 1), key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(order + [0], dtype=np.int64)
        pairs = {}
        for rank, i in enumerate(order):
            piece = pieces[i]
            for cut in range(1, len(piece)):
                if (a := symbols.get(piece[:cut])) is not None and (b := symbols.get(piece[cut:])) is not None:
                    pairs[(a << 22) | b] = rank
        keys = np.array(sorted(pairs), dtype=np.int64)
        self.keys, self.ranks = keys, np.array([pairs[k] for k in keys.tolist()], dtype=np.int64)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 22) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def skipped(word_keys: np.ndarray, turns: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the candidate that has its turn (counted from 0) is skipped."""
    steps = (np.asarray(turns, np.uint64).reshape(-1) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed(word_keys + steps) >> np.uint64(32)) < np.uint64(round(dropout * 2**32))


def merge_rows(vocab: Vocabulary, symbols: np.ndarray, word_keys: np.ndarray, dropout: float) -> np.ndarray:
    """Runs the agenda of many words of one length: ``symbols`` has a row for each word. The
    merged symbols are left where they start; the rest becomes -1."""
    n, length = symbols.shape
    if length == 1:
        return symbols
    follows = np.tile(np.arange(1, length + 2), (n, 1))
    before = np.tile(np.arange(-1, length), (n, 1))
    rank = np.full((n, length), NONE)

    def offer(rows, start):
        middle = follows[rows, start]
        live = middle < length
        rows, start, middle = rows[live], start[live], middle[live]
        rank[rows, start] = vocab.merge_ranks(symbols[rows, start], symbols[rows, middle])

    rank[:, :-1] = vocab.merge_ranks(symbols[:, :-1], symbols[:, 1:])
    rows, turn = np.arange(n), 0
    while len(rows):
        best = rank[rows].argmin(axis=1)
        found = rank[rows, best]
        live = found < NONE
        going = rows = rows[live]
        best, found = best[live], found[live]
        if dropout:
            skip = skipped(word_keys[rows], turn, dropout)
            rank[rows[skip], best[skip]] = NONE
            rows, best, found = rows[~skip], best[~skip], found[~skip]
        turn += 1
        middle = follows[rows, best]
        end = follows[rows, middle]
        symbols[rows, best], symbols[rows, middle] = vocab.by_rank[found], -1
        rank[rows, best] = rank[rows, middle] = NONE
        follows[rows, best], before[rows, end] = end, best
        offer(rows, best)
        left = before[rows, best]
        inner = left >= 0
        rank[rows[inner], left[inner]] = NONE
        offer(rows[inner], left[inner])
        rows = going
    return symbols


def merge_long(vocab: Vocabulary, symbols: np.ndarray, word_key: np.uint64, dropout: float) -> np.ndarray:
    """The agenda of a single long word as a heap."""
    length = len(symbols)
    follows, before = list(range(1, length + 1)), list(range(-1, length - 1))
    agenda: list[tuple[int, int, int, int]] = []
    # Each merge offers two candidates at most, so there are fewer turns than this.
    skips = iter(skipped(np.full(3 * length, word_key), np.arange(3 * length), dropout).tolist())

    def offer(starts: list[int]):
        starts = [s for s in starts if s >= 0 and follows[s] < length]
        if not starts:
            return
        middles = [follows[s] for s in starts]
        ends = [follows[m] for m in middles]
        found = vocab.merge_ranks(symbols[starts], symbols[middles])
        for candidate in zip(found.tolist(), starts, middles, ends, strict=True):
            if candidate[0] < NONE:
                heapq.heappush(agenda, candidate)

    offer(list(range(length - 1)))
    while agenda:
        found, start, middle, end = heapq.heappop(agenda)
        if symbols[start] < 0 or follows[start] != middle or symbols[middle] < 0 or follows[middle] != end:
            continue
        if next(skips):
            continue
        symbols[start], symbols[middle] = vocab.by_rank[found], -1
        follows[start] = end
        if end < length:
            before[end] = start
        offer([start, before[start]])
    return symbols


class Encoder:
    """Encodes texts under a seed and a dropout rate, keeping the plain ids of words it has met."""

    def __init__(self, path: str, seed: int, dropout: float):
        self.vocab, self.seed, self.dropout = vocabulary(path), seed, dropout
        self.dtype = np.dtype("<u2") if self.vocab.n_pieces <= 2**16 else np.dtype("<i4")
        self.byte_ids = self.vocab.byte_ids.tolist()
        self.known: dict[str, tuple[int, bytes]] = {}  # merges made, and packed ids

    def ids_of(self, symbols: list[int]) -> np.ndarray:
        """Ids of merged symbols, with bytes for what is not in the vocabulary."""
        ids: list[int] = []
        for symbol in symbols:
            if symbol < self.vocab.n_pieces:
                ids.append(symbol)
            else:
                ids.extend(map(self.byte_ids.__getitem__, self._char(symbol).encode()))
        return np.array(ids, dtype=self.dtype)

    def _char(self, symbol: int) -> str:
        char = self.vocab.chars.get(symbol) or chr(symbol - self.vocab.first_foreign)
        return SPACE if char == LITERAL else char

    def _merged(self, words: list[str], keys: np.ndarray, dropout: float) -> Iterator[tuple[int, int, bytes]]:
        """For each word, in any order: its place in ``words``, merges made, and packed ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == length)
            same = "".join([words[at] for at in places.tolist()])
            points = np.frombuffer(same.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(-1, length)
            symbols = self.vocab.char_symbol[points]
            if length <= ROW_LENGTH:
                merged = merge_rows(self.vocab, symbols, keys[places], dropout)
            else:
                merged = np.array([merge_long(self.vocab, row, key, dropout) for row, key in zip(symbols, keys[places], strict=True)])
            live = merged >= 0
            plain = ((merged < self.vocab.n_pieces) | ~live).all(axis=1)
            left = live.sum(axis=1)
            flat, ends = merged[live].astype(self.dtype).tobytes(), (left.cumsum() * self.dtype.itemsize).tolist()
            start = 0
            for row, (at, merges, end, easy) in enumerate(zip(places.tolist(), (length - left).tolist(), ends, plain.tolist(), strict=True)):
                yield at, merges, flat[start:end] if easy else self.ids_of([s for s in merged[row].tolist() if s >= 0]).tobytes()
                start = end

    def encode(self, texts: list[str], keys: np.ndarray | None = None) -> list[np.ndarray]:
        """The ids of each text. Texts of equal ``keys`` break up alike; without keys those of
        equal content do."""
        cut = list(map(self.words, texts))
        words, distinct = list(chain.from_iterable(cut)), set().union(*cut)
        if len(self.known) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in distinct & self.known.keys()}
        new = list(distinct - self.known.keys())
        for at, merges, ids in self._merged(new, np.zeros(len(new), np.uint64), 0.0):
            self.known[new[at]] = merges, ids
        found = list(map(self.known.__getitem__, words))
        pieces = list(map(itemgetter(1), found))
        sizes = list(map(len, cut))
        if self.dropout and words:
            if keys is None:
                keys = np.array([zlib.crc32(text.encode()) for text in texts], np.uint64)
            text_keys = mixed(keys ^ np.uint64(zlib.crc32(str(self.seed).encode()) << 32))
            places = np.concatenate([np.arange(size, dtype=np.uint64) for size in sizes])
            word_keys = mixed(np.repeat(text_keys, sizes) + places)
            varied = self._varied(word_keys, np.fromiter(map(itemgetter(0), found), np.int64, len(found)))
            for at, _, ids in self._merged([words[at] for at in varied.tolist()], word_keys[varied], self.dropout):
                pieces[varied[at]] = ids
        ends = np.cumsum([0, *sizes]).tolist()
        return [np.frombuffer(b"".join(pieces[a:b]), dtype=self.dtype).astype("<i4") for a, b in zip(ends, ends[1:])]

    def _varied(self, word_keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """The words of which a plain merge is skipped."""
        rest, out = np.arange(len(merges)), []
        for turn in range(merges.max()):
            rest = rest[merges[rest] > turn]
            skip = skipped(word_keys[rest], turn, self.dropout)
            out.append(rest[skip])
            rest = rest[~skip]
        return np.concatenate([rest[:0], *out])

    @staticmethod
    def words(text: str) -> list[str]:
        return WORD.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)) if text else []

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.vocab.text.__getitem__, ids.tolist())).decode("utf-8")[1:]


@lru_cache(maxsize=4)
def encoder(path: str, seed: int, dropout: float) -> Encoder:
    return Encoder(path, seed, dropout)


def decode(ids: Column, model: str) -> Column:
    """The text of each row of ids."""

    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        pieces = encoder(model, 0, 0.0)
        return pd.Series([None if row is None else pieces.decode(row) for row in rows], dtype=object)

    return texts(ids)


def encode_documents(docs: DataFrame, model: str, seed: int, dropout: float = DROPOUT,
                     copy: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the very
    text) for every row. ``model`` is the path of a SentencePiece model of merge type that
    every executor can open; a dropout of 0 gives the model's own ids. The column ``copy``
    numbers the copies of a repeated document, so that each breaks up in its own way; rows that
    are equal in id, text and copy get equal ids."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model, seed, dropout)
        for batch in batches:
            at, keys = 0, batch.column("key").to_numpy().view(np.uint64)
            for texts in portions(batch.column("text").to_pylist()):
                rows = pieces.encode(texts, keys[at:at + len(texts)])
                sizes = np.array([len(row) for row in rows], dtype=np.int64)
                ends = pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())
                lossless = [pieces.decode(row) == text for row, text in zip(rows, texts, strict=True)]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(at, len(rows)),
                    "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows), pa.int32())),
                    "n_tokens": pa.array(sizes), "lossless": pa.array(lossless)})
                at += len(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"),
                        F.xxhash64("doc_id", "text", *([copy] if copy else [])).alias("key"))
    return texts.mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long, lossless boolean")
