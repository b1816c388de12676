"""Token ids of documents as Arrow files of equal-length sequences.

Documents are encoded in ascending order of ``doc_id`` and laid end to end, each with an end
id. The row of ids is cut into sequences of ``SEQUENCE`` ids. Every task writes one Arrow IPC
file with the columns ``ids`` and ``mask``, both fixed-size lists, ``BATCH`` sequences to a
record batch: sequence i stands in batch i // BATCH at row i % BATCH, and a reader that maps
the file gets it without copying. Only the last sequence of a file is padded; its padding has
the mask false.

An index table says where each document stands. It names the files that count: one written
by a task that was lost and run again is in no index.

Null and empty texts have the end id alone. Repeated rows are written once each; rows without
``doc_id`` come first. An empty table gives an index without rows.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlake.llm.text import portions, whole_text
from freshlake.session import new_work_dir

SEQUENCE = 2048
BATCH = 64
END_ID = 0
CACHED_WORDS = 1_000_000
MARKS = ".,;:!?#$%&*"  # that may end a word; no apostrophe, as "'s" has an id of its own

# A single space before a character starts a new word in byte-level vocabularies, so texts
# may be cut there and each distinct word encoded once.
WORD_START = re.compile(r"(?<=\S)(?= \S)")


class WordEncoder:
    """Encodes texts with a tokenizers file, keeping the ids of words it has met.

    Strings of special tokens inside a text get the special id, as the library has it, unless
    ``special_as_text`` is set. Texts are cut at single spaces and line ends. In those that hold a special
    string, or a space beside other white space, words are cut with care or not at all."""

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 2**16 else np.dtype("<u4")
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [] if special_as_text else [token.content for token in added]
        self.known: dict[str, bytes | None] = {}  # by word without its space; None for no whole word
        self.others: dict[str, bytes] = {}  # by piece as it stands
        self.marks: dict[str, bytes] = {}  # by the marks that end a word
        # Some vocabularies join marks and line ends; others cut words by case. They take longer ways.
        (self.line_end,) = self._pack(["\n"])
        takes_space = any(token.lstrip or token.rstrip for token in added)
        apart = [mark + self.line_end + self._pack(["a"])[0] for mark in self._pack(list(MARKS))]
        self.lines_apart = (not takes_space and len(self.line_end) == self.dtype.itemsize
                            and self._pack([f"{mark}\na" for mark in MARKS]) == apart)
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(" aBc") if self.tokenizer.pre_tokenizer else []
        plain = self.tokenizer.normalizer is None and all(token.special for token in added)
        self.space = cut[0][0][:-3] if plain and len(cut) == 1 else ""  # as the model sees it before a word

    def _pack(self, pieces: list[str]) -> list[bytes]:
        kind = self.dtype.char
        return [array(kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _pack_words(self, words: list[str], lead: str = " ") -> list[bytes]:
        """The ids of words, each behind ``lead``: a thousand to a text, parted by line ends."""
        words = [lead + word for word in words]
        if not self.lines_apart:
            return self._pack(words)
        out, width, line_end = [], self.dtype.itemsize, np.frombuffer(self.line_end, self.dtype)
        for text in self._pack(["\n".join(words[at:at + 1000]) for at in range(0, len(words), 1000)]):
            ends = (np.flatnonzero(np.frombuffer(text, self.dtype) == line_end) * width).tolist()
            out += [text[start:end] for start, end in zip([0, *[end + width for end in ends]], [*ends, len(text)], strict=True)]
        return out

    def _pack_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of ASCII letters, each behind a space. They go to the model as they are, since
        the search for places to cut them takes longer than their ids."""
        if not self.space:
            return self._pack_words(words)
        kind, tokenize, space = self.dtype.char, self.tokenizer.model.tokenize, self.space
        return [array(kind, [token.id for token in tokenize(space + word)]).tobytes() for word in words]

    def _has_special(self, text: str) -> bool:
        return any(string in text for string in self.special)

    def _learn(self, words: set[str]):
        """Adds the ids of words as they are encoded behind a space, or, after a line end, at the start of a line."""
        if len(self.known) > CACHED_WORDS:  # words met again are frequent ones; of the others, later ones stay
            later = dict(islice(self.known.items(), CACHED_WORDS // 2, None))
            self.known = later | {word: self.known[word] for word in words & self.known.keys()}
        known = self.known
        new = [word for word in words if word not in known]
        known.update(dict.fromkeys(new))
        # Byte-level vocabularies part letters from marks, so "word," is "word" and ",".
        plain, marked, first = set(), [], []
        for word in new:
            if word.isalpha():
                plain.add(word)
            elif (bare := word.rstrip(MARKS)).isalpha():
                marked.append((word, bare, word[len(bare):]))
            elif word == "\n" and self.lines_apart:
                known[word] = self.line_end
            elif word and not word[-1].isspace():
                if not word[0].isspace():
                    plain.add(word)
                elif self.lines_apart and word[0] == "\n" and not word[1].isspace():
                    first.append(word)
        plain.update(bare for _, bare, _ in marked if known.get(bare) is None)
        letters = [word for word in plain if word.isascii() and word.isalpha()]
        known.update(zip(letters, self._pack_letters(letters), strict=True))
        others = list(plain.difference(letters))
        known.update(zip(others, self._pack_words(others), strict=True))
        known.update((word, self.line_end + ids) for word, ids in zip(
            first, self._pack_words([word[1:] for word in first], ""), strict=True))
        marks = list({end for _, _, end in marked}.difference(self.marks))
        self.marks.update(zip(marks, self._pack(marks), strict=True))
        known.update((word, known[bare] + self.marks[end]) for word, bare, end in marked)

    def _cut_with_care(self, text: str) -> bytes:
        """The ids of a text with several spaces in a row, or a space at the end of a line."""
        if self._has_special(text):
            return self._pack([text])[0]
        pieces = WORD_START.split(text)
        if len(self.others) > CACHED_WORDS // 10:
            self.others = {}
        new = list(dict.fromkeys(piece for piece in pieces if piece not in self.others))
        self.others.update(zip(new, self._pack(new), strict=True))
        return b"".join(map(self.others.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed numbers of ``dtype``."""
        spaced = [text.replace("\n", " \n") for text in texts] if self.lines_apart else texts
        cut = [text.split(" ") for text in spaced]
        firsts = self._pack([words[0] for words in cut])
        rest = [words[1:] for words in cut]
        self._learn(set().union(*rest))
        known, out = self.known.__getitem__, []
        for text, lines, words, first, following in zip(texts, spaced, cut, firsts, rest, strict=True):
            # Two line ends have an id of their own, unless a word follows at once.
            together = "\n \n " in lines or lines.endswith("\n \n")
            if together or words[0][-1:].isspace() or following and not words[0] or self._has_special(text):
                out.append(self._cut_with_care(text))
                continue
            try:
                out.append(first + b"".join(map(known, following)))
            except TypeError:  # a None among them
                out.append(self._cut_with_care(text))
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, uri: str, dtype: np.dtype):
        self.dtype, self.rest, self.length = dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE)),
                                 ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        store, path = _store(uri)
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes):
        self.rest.append(ids)
        self.length += len(ids) // self.dtype.itemsize
        if self.length >= SEQUENCE * BATCH:
            self.flush(self.length // (SEQUENCE * BATCH) * BATCH)

    def flush(self, sequences: int):
        ids = np.frombuffer(b"".join(self.rest), dtype=self.dtype)
        now, size = ids[:sequences * SEQUENCE], sequences * SEQUENCE
        mask = np.arange(size) < len(now)
        now = np.concatenate([now, np.zeros(size - len(now), self.dtype)])
        for at in range(0, size, SEQUENCE * BATCH):
            part = slice(at, at + SEQUENCE * BATCH)
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(now[part]), SEQUENCE),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), SEQUENCE)], schema=self.schema))
        self.rest = [ids[size:].tobytes()]
        self.length = max(0, len(ids) - size)

    def close(self):
        if self.length:
            self.flush(-(-self.length // SEQUENCE))
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of a file."""

    def __init__(self, uri: str):
        store, path = _store(uri)
        source = pa.memory_map(path) if isinstance(store, pyarrow.fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.number, self.batch = -1, np.empty(0)

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the file's row of ids."""
        parts, end, wide = [], start + n, SEQUENCE * BATCH
        while start < end:
            number, at = divmod(start, wide)
            if number != self.number:
                self.number = number
                self.batch = self.file.get_batch(number).column(0).values.to_numpy(zero_copy_only=True)
            parts.append(self.batch[at:at + end - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes the files and the index to ``folder``, a new one that all executors share, and
    returns the index: ``part`` (number of the file), ``path``, ``doc_id``, ``offset`` in the
    file's ids and ``n_tokens``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        path, writer, offset = f"{folder}/ids/{part:06d}-{uuid.uuid4().hex}.arrow", None, 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            if writer is None:
                store, at = _store(f"{folder}/ids")
                store.create_dir(at, recursive=True)
                writer = SequenceWriter(path, encoder.dtype)
            sizes = []
            for texts in portions(batch["text"].tolist()):
                for ids in encoder.encode(texts):
                    writer.add(ids + end)
                    sizes.append(len(ids) // encoder.dtype.itemsize + 1)
            sizes = np.array(sizes, dtype=np.int64)
            yield pd.DataFrame({"part": part, "path": path, "doc_id": batch["doc_id"].astype("Int64"),
                                "offset": offset + np.cumsum(sizes) - sizes, "n_tokens": sizes})
            offset += int(sizes.sum())
        if writer is not None:
            writer.close()

    in_order = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    in_order.mapInPandas(write, "part long, path string, doc_id long, offset long, n_tokens long").write.parquet(
        f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """Reads every document's ids back: ``doc_id``, ``start`` (ids before it in all files),
    ``n_tokens`` and ``ids_crc32`` of its ids as little-endian 32-bit numbers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for row in batch[["path", "offset", "n_tokens"]].itertuples(index=False):
                if row.path != path:
                    path, reader = row.path, SequenceReader(row.path)
                sums.append(zlib.crc32(reader.ids(row.offset, row.n_tokens).astype("<u4").tobytes()))
            yield batch[["part", "doc_id", "offset", "n_tokens"]].assign(ids_crc32=np.array(sums, dtype=np.int64))

    # One row for each file.
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", before.alias("before"))
    sums = index.repartition("path").sortWithinPartitions("path", "offset").mapInPandas(
        read, "part long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return sums.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def store_and_read(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes ``docs`` to new files in the shared folder and reads them back."""
    return read_documents(write_documents(docs, new_work_dir(docs.sparkSession, "token-files"), tokenizer))
