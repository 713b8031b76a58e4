"""Find benchmark items inside long documents by MinHash containment search.

An item is found in a document that holds at least 0.75 of the item's distinct
five-word shingles (an item of fewer words counts as one shingle of its length).
Items are partitioned by size: a class holds those whose number of shingles has the same
bit length.  Each item has a MinHash sketch of its smallest shingle hashes, one more than
a match in its class may lack, so a matching document always holds part of the sketch.
Documents search each class by itself; the items met are then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import SHINGLE_WORDS, gram_hashes, text_words
from tidewater.sources.tables import read_table

CONTAINMENT_PERCENT = 75
#: Items, and characters of their texts, whose sketches and shingles go to the tasks together; more
#: take more passes over the documents.  A single longer item has a block of its own.
BLOCK_ITEMS, BLOCK_CHARS = 50_000, 50_000_000


class ItemIndex:
    """Shingles of one block of items, and their sketches by shingle length and size class."""

    def __init__(self, ids: list[int | None], texts: pa.Array) -> None:
        self.ids = ids
        self.shingles: list[np.ndarray] = []
        sketches: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
        for i, words in enumerate(text_words(texts)):
            length = min(SHINGLE_WORDS, len(words))
            own = np.unique(gram_hashes(words, length)) if length else words
            self.shingles.append(own)
            if length:
                size_class = len(own).bit_length()
                missing = (1 << size_class) * (100 - CONTAINMENT_PERCENT) // 100
                sketches.setdefault((length, size_class), []).append((own[:missing + 1], i))
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for (length, _), parts in sorted(sketches.items(), key=lambda entry: entry[0]):
            hashes = np.concatenate([s for s, _ in parts])
            owners = np.repeat([i for _, i in parts], [len(s) for s, _ in parts])
            order = np.argsort(hashes, kind="stable")
            self.classes.setdefault(length, []).append((hashes[order], owners[order]))

    def find(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """Items found in a text: place in the block, shingles, and how many the text holds."""
        found = []
        for length, classes in self.classes.items():
            held = np.unique(gram_hashes(words, length))
            if not len(held):
                continue
            for hashes, owners in classes:
                for item in self.met(held, hashes, owners):
                    own = self.shingles[item]
                    place = np.minimum(np.searchsorted(held, own), len(held) - 1)
                    shared = int((held[place] == own).sum())
                    if 100 * shared >= CONTAINMENT_PERCENT * len(own):
                        found.append((int(item), len(own), shared))
        return found

    @staticmethod
    def met(held: np.ndarray, hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Items of one size class with a sketch hash among the sorted shingles of a text."""
        if len(hashes) < len(held):
            place = np.minimum(np.searchsorted(held, hashes), len(held) - 1)
            return np.unique(owners[held[place] == hashes])
        low, high = np.searchsorted(hashes, held), np.searchsorted(hashes, held, "right")
        hit = np.flatnonzero(high > low)
        return np.unique(np.concatenate([owners[low[i]:high[i]] for i in hit])) if len(hit) else owners[:0]


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all of ``items`` (``item_id``, ``text``), a bounded block at a time."""
    ids, texts, chars = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        if ids and (len(ids) == BLOCK_ITEMS or chars + len(row[1] or "") > BLOCK_CHARS):
            yield ItemIndex(ids, pa.array(texts, pa.string()))
            ids, texts, chars = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1] or "")
    if ids:
        yield ItemIndex(ids, pa.array(texts, pa.string()))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document and an item found in it.

    Returns ``doc_id``, ``item_id``, ``item_shingles`` and ``shared_shingles``.
    Repeated rows on either side each give their own pairs.  Null or blank texts
    and items match nothing; other columns are ignored.
    """
    schema = "doc_id long, item_id long, item_shingles long, shared_shingles long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [(doc, index.ids[item], size, held)
                        for doc, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1)))
                        for item, size, held in index.find(words)]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles"])

        result = result.union(docs.mapInArrow(run, schema))
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with all their columns."""
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        place = docs.columns.index("text")

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not shared.value.find(words) for words in text_words(batch.column(place))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in the whole ``documents`` table."""
    return find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
