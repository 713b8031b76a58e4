"""Pack tokenized documents into sequences of bounded length, best fit first.

Packing is hierarchical: each partition packs its own pieces by best fit, longest
first, and emits the sequences that are nearly full.  The others become items of
the next round, which has fewer partitions, until one partition has packed what
is left.  A document longer than a sequence is cut; its first piece takes what
the whole sequences leave.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: A sequence with at most this many free places is emitted without another round.
SPARE_TOKENS = 8
#: Items that one task packs at a time.
ROUND_ITEMS = 30_000
#: The id after each document's tokens.
SEPARATOR = b"\0\0\0\0"
#: A text's own end-of-text token, and its id, which follows those of the vocabulary file.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()
#: Words whose ids a worker remembers.
CACHED_WORDS = 250_000

#: Marks after a word that never share a token with its letters.
ENDINGS = ".,;:!?$%&*#)|"

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space with other white space before or after it.
SPACES = re.compile(r" (?:\s|(?<=\s ))")

PIECE = np.dtype([("doc_id", "<i8"), ("known", "?"), ("piece", "<i4"), ("start", "<i8"),
                  ("length", "<i4"), ("ids_crc32", "<u4")])


class Endings(dict):
    """Token ids of the punctuation after words."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, marks: str) -> bytes:
        ids = self.encode(marks)
        if len(self) < CACHED_WORDS and len(marks) < 8:
            self[marks] = ids
        return ids


class WordIds(dict):
    """Token ids, as little-endian bytes, of words with the space before them."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.endings = Endings(self.encode)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(ENDINGS)
        if letters != word and letters.isalpha():
            ids = self[letters] + self.endings[word[len(letters):]]
        else:
            ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text.

        No token reaches across a single space from the left, so the ids of a
        text are those of its words in turn; runs of white space have tokens of their own.
        """
        if END_OF_TEXT in text:
            return END_OF_TEXT_ID.join(map(self.text, text.split(END_OF_TEXT)))
        if SPACES.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary in ``path``, loaded once per worker."""
    return WordIds(path)


def pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cut each document's ids, with its separator, into pieces of at most one sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.text(text.as_py() or "") + SEPARATOR
                total = len(ids) // 4
                start, stop = 0, total % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                for piece in range(-(-total // SEQUENCE_TOKENS)):
                    rows.append((doc, piece, start, stop - start, crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + SEQUENCE_TOKENS
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5,
                                                (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, piece int, start long, length int, ids_crc32 long")


def best_fit(lengths: np.ndarray) -> list[list[int]]:
    """Put items into bins of one sequence: longest first, each where the least room is left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(i)
        else:
            room, place = SEQUENCE_TOKENS, len(bins)
            bins.append([i])
        by_room[room - length].append(place)
        rooms |= 1 << (room - length)
    return bins


def pack_items(items: DataFrame, step: int) -> DataFrame:
    """One round: pack each partition's items (``length``, ``content``) into sequences."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        frame = pd.concat(frames)
        lengths, content = frame.length.to_numpy(), frame.content.to_numpy()
        first = (step << 56) + (TaskContext.get().partitionId() << 32)
        packed = best_fit(lengths)
        yield pd.DataFrame({"sequence_id": [first + i for i in range(len(packed))],
                            "length": [int(lengths[b].sum()) for b in packed],
                            "content": [b"".join(content[b]) for b in packed]})

    return items.select("length", "content").mapInPandas(run, "sequence_id long, length int, content binary")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences.

    Returns per piece ``doc_id``, ``piece``, ``start`` (ids of its document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the
    sequence).  A null or empty text is its separator alone; repeated rows are
    packed each for itself; other columns are ignored.
    """
    def as_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = np.zeros(len(frame), PIECE)
            packed["known"] = frame.doc_id.notna()
            for name in PIECE.names:
                if name != "known":
                    packed[name] = frame[name].fillna(0) if name == "doc_id" else frame[name]
            yield pd.DataFrame({"length": frame.length, "content": [p.tobytes() for p in packed]})

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            content = np.frombuffer(b"".join(frame.content), PIECE)
            counts = np.array([len(c) // PIECE.itemsize for c in frame.content], np.int64)
            out = pd.DataFrame({n: content[n] for n in PIECE.names if n != "known"})
            out["doc_id"] = out.doc_id.astype("Int64").mask(~content["known"])
            out["sequence_id"] = np.repeat(frame.sequence_id.to_numpy(), counts)
            before = np.cumsum(content["length"], dtype=np.int64) - content["length"]
            first = np.cumsum(counts) - counts
            out["offset"] = before - np.repeat(before[first] if len(before) else before, counts)
            yield out

    items = stage(pieces(docs, vocabulary).mapInPandas(as_items, "length int, content binary"))
    done, step = [], 0
    while True:
        parts = max(1, -(-items.count() // ROUND_ITEMS))
        packed = stage(pack_items(items.repartition(parts), step))
        full = F.col("length") >= SEQUENCE_TOKENS - SPARE_TOKENS
        if parts == 1:
            done.append(packed)
            break
        done.append(packed.where(full))
        items, step = packed.where(~full), step + 1
        if items.count() > 0.9 * ROUND_ITEMS * parts:
            # Hardly anything fits together any more: what is left stays as it is.
            done.append(items)
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.mapInPandas(unpack, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table packed with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
