"""Hard negatives for training a retriever: vectors of another label that score almost like a match.

Every vector is rotated into several bases at once, and the signs of its coordinates
are kept as a one-bit code, together with the vector's alignment to its code.  The
number of bits that a code shares with the anchor's rotated vector estimates the inner
product.  What the code does not tell is the part of the vector at right angles to it,
whose length is known, so that by the inequality of Cauchy and Schwarz the true score
lies in an interval around the estimate.  Only vectors whose interval allows them into
the result are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stage

#: Sign bits per component of a vector: bases into which it is rotated.
BASES = 16
#: Bits of the anchor's rotated coordinates.
LEVEL_BITS = 10
BLOCK_VECTORS = 16_384
BLOCK_ANCHORS = 4096

CODED = "vec_id long, label long, vector binary, code binary, scale double, inverse double, rest double"
FOUND = "anchor_key long, anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def rotations(width: int) -> np.ndarray:
    """``BASES`` fixed random rotations of vectors with ``width`` components, one above the other."""
    rng = np.random.default_rng(20260401)
    return np.concatenate([np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(BASES)])


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes of whole-number vectors, and per vector what turns its code into an interval.

    A code has one bit per row of ``turns``, filled up to whole 64-bit words.  With ``s``
    the sum of an anchor's rotated coordinates, each with the sign in the code, the
    vector's part along the code scores ``scale * s`` and the code's direction scores
    ``inverse * s``; ``rest`` is the length of the part at right angles.
    """
    turned = vectors @ turns.T
    signs = np.where(turned >= 0, 1.0, -1.0)
    long = np.linalg.norm(signs @ turns, axis=1)
    along = np.abs(turned).sum(axis=1) / long
    rest = np.sqrt(np.maximum((vectors.astype(float) ** 2).sum(axis=1) - along ** 2, 0))
    bits = np.zeros((len(vectors), -(-len(turns) // 64) * 64), np.uint8)
    bits[:, :len(turns)] = turned >= 0
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64), along / long, 1 / long, rest


def intervals(code: np.ndarray, scale: np.ndarray, inverse: np.ndarray, rest: np.ndarray,
              anchor: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each coded vector can have with ``anchor``."""
    turned = turns @ anchor
    low = turned.min()
    step = (turned.max() - low) / (2 ** LEVEL_BITS - 1) or 1.0
    level = np.rint((turned - low) / step).astype(np.int64)
    error = np.abs(turned - low - level * step).sum()
    bits = np.zeros((LEVEL_BITS, code.shape[1] * 64), np.uint8)
    bits[:, :len(turns)] = level >> np.arange(LEVEL_BITS)[:, None] & 1
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    shared = np.zeros(len(code), np.int64)
    for i, plane in enumerate(planes):
        shared += np.bitwise_count(code & plane).sum(axis=1, dtype=np.int64) << i
    ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
    total = 2 * (low * ones + step * shared) - (low * len(turns) + step * level.sum())
    length = float((anchor.astype(float) ** 2).sum())
    across = rest * np.sqrt(np.maximum(length - (inverse * np.maximum(np.abs(total) - error, 0)) ** 2, 0))
    # Room for rounding.
    half = scale * error + across + 1e-9 * (np.abs(scale * total) + across) + 1e-3
    return scale * total - half, scale * total + half


def coded(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` with their codes; shorter ones are filled up with zeros."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = rotations(width)
        for frame in frames:
            matrix = np.zeros((len(frame), width), np.int64)
            for i, vector in enumerate(frame.vector):
                matrix[i, :len(vector)] = vector
            code, scale, inverse, rest = encode(matrix, turns)
            yield pd.DataFrame({"vec_id": frame.vec_id, "label": frame.label, "vector": [x.tobytes() for x in matrix],
                                "code": [x.tobytes() for x in code], "scale": scale, "inverse": inverse, "rest": rest})

    return vectors.select("vec_id", "label", "vector").mapInPandas(run, CODED)


class Block:
    """Coded vectors that are searched together."""

    def __init__(self, frame: pd.DataFrame) -> None:
        stacked = lambda name, kind: np.frombuffer(b"".join(frame[name]), kind).reshape(len(frame), -1)
        self.ids, self.labels = frame.vec_id.to_numpy(), frame.label.to_numpy()
        self.vectors, self.code = stacked("vector", np.int64), stacked("code", np.uint64)
        self.facts = [frame[x].to_numpy() for x in ("scale", "inverse", "rest")]

    def intervals(self, rows: np.ndarray, anchor: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return intervals(self.code[rows], *(x[rows] for x in self.facts), anchor, turns)


def least_of_best(scores: np.ndarray, k: int) -> float:
    """The ``k``-th highest score, or minus infinity if there are fewer."""
    return np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf


def best_matches(k: int) -> Callable:
    """A function that finds an anchor's ``k`` best vectors of its own label in a block."""
    def search(block: Block, anchor, vector: np.ndarray, turns: np.ndarray) -> Iterator[tuple]:
        rows = np.flatnonzero((block.labels == anchor.anchor_label) & (block.ids != anchor.anchor_vec_id))
        low, high = block.intervals(rows, vector, turns)
        rows = rows[high >= least_of_best(low, k)]
        scores = block.vectors[rows] @ vector
        for i in np.lexsort((block.ids[rows], -scores))[:k]:
            yield None, None, block.ids[rows[i]], scores[i]

    return search


def near_misses(k: int, least: int, most: int) -> Callable:
    """A function that finds the ``k`` best vectors of other labels for each of an anchor's positives.

    Their scores are from ``least`` to ``most`` percent of the positive's.
    """
    def search(block: Block, anchor, vector: np.ndarray, turns: np.ndarray) -> Iterator[tuple]:
        rows = np.flatnonzero(block.labels != anchor.anchor_label)
        low, high = block.intervals(rows, vector, turns)
        for positive_id, positive_score in zip(anchor.positive_ids, anchor.positive_scores):
            bottom, top = -(-least * int(positive_score) // 100), most * int(positive_score) // 100
            enough = max(bottom, least_of_best(low[(low >= bottom) & (high <= top)], k))
            open_rows = rows[(high >= enough) & (low <= top)]
            scores = block.vectors[open_rows] @ vector
            fits = (scores >= bottom) & (scores <= top)
            open_rows, scores = open_rows[fits], scores[fits]
            for i in np.lexsort((block.ids[open_rows], -scores))[:k]:
                yield positive_id, positive_score, block.ids[open_rows[i]], scores[i]

    return search


def search_all(vectors: DataFrame, anchors: DataFrame, width: int, search: Callable) -> DataFrame:
    """Let every anchor search all coded vectors, block by block."""
    def run(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            block, turns = Block(rows), rotations(width)
            for anchor in asked.itertuples():
                vector = np.frombuffer(anchor.anchor_vector, np.int64)
                out += [(anchor.anchor_key, anchor.anchor_vec_id, *found) for found in search(block, anchor, vector, turns)]
        names = [x.split()[0] for x in FOUND.split(", ")]
        return pd.DataFrame(out, columns=names).astype("Int64")

    blocks, chunks = 1 + vectors.count() // BLOCK_VECTORS, 1 + anchors.count() // BLOCK_ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector", F.monotonically_increasing_id()), F.lit(blocks))) \
        .withColumn("chunk", every(chunks))
    # New columns, as both sides come from the same table.
    asked = anchors.select(*[F.col(c).alias(f"anchor_{c}" if c in vectors.columns else c) for c in anchors.columns]) \
        .withColumn("chunk", F.pmod("anchor_key", F.lit(chunks))).withColumn("block", every(blocks))
    return dealt.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInPandas(run, FOUND)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for every pair of an anchor and one of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers), without nulls;
    rows that fit the condition ``is_anchor`` are anchors.  An anchor's positives are
    the ``positives`` other rows of its label with the highest inner products.  Its
    negatives for one of them are the ``negatives`` best rows of other labels that score
    from ``least`` to ``most`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller ``vec_id``, and
    pairs without negatives have no rows.  Shorter vectors count as filled up with
    zeros.  Repeated anchors and positives are answered once, and repeated negatives
    are ranked each.  Scores must fit 64 bits.
    """
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 1)
    rows = stage(coded(vectors, width))
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector").distinct() \
        .withColumn("anchor_key", F.xxhash64("vec_id", "label", "vector"))
    best = [F.desc("score"), "vec_id"]
    matches = search_all(rows, anchors, width, best_matches(positives)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor_key").orderBy(*best))).where(F.col("rank") <= positives)
    pairs = matches.groupBy("anchor_key").agg(F.collect_set(F.struct("vec_id", "score")).alias("found")).select(
        "anchor_key", F.col("found.vec_id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    asked = stage(anchors.join(pairs, "anchor_key"))
    pair = Window.partitionBy("anchor_key", "positive_id", "positive_score").orderBy(*best)
    found = search_all(rows, asked, width, near_misses(negatives, least, most)).withColumn("rank", F.row_number().over(pair))
    return found.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives among ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Rows whose id is divisible by 100 are anchors.  Components x count as floor(256 x).
    Rows without a label, and vectors that are null or hold a null, NaN or infinite
    component, are left out; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_negatives(vectors, "vec_id % 100 = 0")
