"""Phrases whose words keep company far more often than chance, by prefix-free parsing.

Texts are cut into overlapping chunks wherever two neighbouring words have a certain
hash, so that a passage gives the same chunks wherever it is repeated.  The distinct
chunks are the dictionary, and how often each occurs is its parse frequency.  Phrases
are then counted in the dictionary alone, each weighted by its chunk's frequency.  A
chunk reaches far enough into the next one to hold every phrase that starts in it, and
a phrase belongs to the chunk that it starts in, so that overlaps count once.

A phrase can only be frequent if its parts are.  Phrases are therefore counted by
length, and those with a part that is too rare are left out.  The frequent parts of
one length are known to all tasks as a bit field of fixed size: it may let a rare
phrase pass, which is then counted, but never keeps a frequent one out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shingles import gram_hashes, mix, text_blocks, word_hashes
from tidewater.session import stage
from tidewater.sources.tables import read_table

#: A chunk starts at about one word in so many.
WORDS_PER_CHUNK = 16
#: Phrases that are counted together before they leave a task, about.
BATCH_WORDS = 1 << 21
#: Bits that tell which phrases of one length can be frequent (8 MB).
FILTER_BITS = 1 << 26
#: Parts in which each language's phrases are ranked before the best are ranked together.
RANK_PARTS = 64
#: Language of texts that name none.
NO_LANG = "und"

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of a block of texts: where they lie, their hashes and their pieces.

    ``left`` is the number of words from a word to the end of its piece, itself
    included, and ``text`` the number of its text.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray) -> None:
        kind = _KIND[data]
        inside = kind == _WORD
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.start, self.stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(ends, self.start, "right")
        self.hash = word_hashes(np.where(inside, data, 32).astype(np.uint8), ends)[0] if len(data) else np.empty(0, np.uint64)
        piece = np.cumsum(kind == _BREAK)[self.start] + self.text
        heads = np.flatnonzero(np.diff(piece, prepend=-1))
        self.left = np.repeat(np.append(heads, len(piece))[1:], np.diff(np.append(heads, len(piece)))) - np.arange(len(piece))


def slices(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Strings of the given byte ranges, which may overlap."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(stop - start, out=offsets[1:])
    places = np.repeat(start - offsets[:-1], stop - start) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[places])).cast(pa.string())


def cut_chunks(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that cuts texts into chunks for phrases of up to ``longest`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in text_blocks(batch.column("text")):
                words = Words(data, ends)
                count = len(words.start)
                if not count:
                    continue
                opens = np.diff(words.text, prepend=-1) > 0
                # The last word of a text has no neighbour to tell by.
                opens[:-1] |= (gram_hashes(words.hash, 2) % np.uint64(WORDS_PER_CHUNK) == 0) & ~opens[1:]
                head = np.flatnonzero(opens)
                tail = np.append(head[1:], count) - 1
                end = tail + np.minimum(longest, words.left[tail]) - 1
                yield pa.record_batch({
                    "lang": batch.column("lang").take(pa.array(row + words.text[head])),
                    "own": pa.array((tail - head + 1).astype(np.int32)),
                    "chunk": slices(_LOWER[data], words.start[head], words.stop[end])})

    return run


def passes(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = (grams >> np.uint64(6)) % np.uint64(len(bits))
    return (bits[slot] >> (grams & np.uint64(63))) & np.uint64(1) > 0


def with_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each and the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[heads]], order[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


class ChunkBlock:
    """The phrases that start in the chunks of one block of the dictionary."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> None:
        self.data, self.words, self.rows = data, Words(data, ends), rows
        chunk = self.words.text
        place = np.arange(len(chunk)) - np.searchsorted(chunk, chunk)
        self.own = place < rows.column("own").to_numpy()[chunk]
        self.count = rows.column("n").to_numpy()[chunk]
        self.lang_code = rows.column("lang_code").to_numpy()[chunk].astype(np.uint64)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the language and the ``size`` words from every word on, while there are so many."""
        found = gram_hashes(self.words.hash, size)
        return mix(found ^ self.lang_code[:len(found)])

    def starts(self, size: int) -> np.ndarray:
        """Words at which a phrase of ``size`` words of the chunk itself starts."""
        return np.flatnonzero(self.own & (self.words.left >= size))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ChunkBlock]:
    for batch in batches:
        for row, data, ends in text_blocks(batch.column("chunk")):
            yield ChunkBlock(batch.slice(row, len(ends)), data, ends)


def gram_counts(size: int, shorter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts the hashes of phrases of ``size`` words, if both their parts pass ``shorter``."""
    def count(held: list) -> pa.RecordBatch:
        keys, _, sums = with_sums(*(np.concatenate(x) for x in zip(*held)))
        return pa.record_batch({"gram": keys.view(np.int64), "n": sums})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for block in _blocks(batches):
            at, grams = block.starts(size), block.grams(size)
            if shorter is not None:
                part = passes(shorter.value, block.grams(size - 1))
                at = at[part[at] & part[at + 1]]
            held.append((grams[at], block.count[at]))
            words += len(at)
            if words >= BATCH_WORDS:
                yield count(held)
                held, words = [], 0
        if held:
            yield count(held)

    return run


def phrase_counts(filters: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts phrases by their words; ``filters`` has the bits of each length from 1 on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = block.words
            # The words again, with one space after each.
            stop = np.cumsum(words.stop - words.start + 1)
            text = np.full(stop[-1] if len(stop) else 0, 32, np.uint8)
            length = words.stop - words.start
            inside = np.ones(len(text), bool)
            inside[stop - 1] = False
            text[inside] = block.data[np.repeat(words.start - np.cumsum(length) + length, length) + np.arange(length.sum())]
            start = stop - length - 1
            for size, bits in enumerate(filters, 1):
                at, grams = block.starts(size), block.grams(size)
                at = at[passes(bits.value, grams[at])]
                _, first, sums = with_sums(grams[at], block.count[at])
                at = at[first]
                yield pa.record_batch({
                    "lang": block.rows.column("lang").take(pa.array(words.text[at])),
                    "phrase": slices(text, start[at], stop[at + size - 1] - 1),
                    "size": pa.array(np.full(len(at), size, np.int32)), "n": pa.array(sums)})

    return run


def frequent_bits(grams: DataFrame) -> np.ndarray:
    """Bit field of the hashes in ``grams``; at most ``FILTER_BITS`` / 64 rows reach the driver."""
    slot = F.shiftrightunsigned("gram", 6).bitwiseAND(FILTER_BITS // 64 - 1)
    bit = F.expr("shiftleft(1L, int(gram & 63))")
    rows = grams.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``min_count`` times or more, and the words per language.

    The first result has ``lang``, ``phrase`` (words joined by a space), ``size`` and
    ``n``; the second ``lang`` and ``words``, the number of all word occurrences.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.col("text").cast("string"))
    chunks = stage(texts.mapInArrow(cut_chunks(longest), "lang string, own int, chunk string")
                   .groupBy("lang", "own", "chunk").agg(F.count("*").alias("n"))
                   .withColumn("lang_code", F.xxhash64("lang")))
    filters = []
    for size in range(1, longest + 1):
        counts = chunks.mapInArrow(gram_counts(size, filters[-1] if filters else None), "gram long, n long")
        enough = counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        filters.append(spark.sparkContext.broadcast(frequent_bits(enough)))
    found = chunks.mapInArrow(phrase_counts(filters), "lang string, phrase string, size int, n long")
    frequent = found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return stage(frequent), chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("words"))


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language.

    ``docs`` has ``text`` and ``lang``; texts of no language share one, ``und``.  Case
    is ignored for A to Z, and phrases do not reach over punctuation or line ends.  A
    phrase's score is 1000 times how much more often it occurs than its two parts would
    meet by chance, rounded down, for the cut into two parts that scores lowest (of
    equal ones, the shortest first part).  Phrases that only ever occur inside one
    longer phrase are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r`` (occurrences of
    the phrase, its first and its second part), ``n`` (words of the language) and
    ``score``.  Null and empty texts count for nothing, repeated rows count each, and
    other columns are ignored; without frequent phrases the result is empty.
    """
    frequent, totals = frequent_phrases(docs, min_count, longest)
    words = F.split("phrase", " ")
    longer = frequent.where("size > 1").withColumn("word", words)
    # Every shorter phrase inside a phrase, with the longer one's occurrences.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.array_join(F.slice("word", i, k), " "))))
    inside = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("around")) \
        .groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = longer.join(inside, ["lang", "phrase"], "left").where("around is null or around < n")

    part = lambda i, k: F.array_join(F.slice("word", i, k), " ")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("head"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # One row per language, looked up by every cut.
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "score", F.expr("(1000 * cast(a as decimal(20)) * cast(words as decimal(14))) div (cast(l as decimal(19)) * cast(r as decimal(18)))"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    top = lowest.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= best)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of ``documents``."""
    return mine_phrases(read_table(spark, base_dir, "documents"))
