"""Exact top-k inner-product search with an impact-ordered index.

Vectors are dealt into blocks of bounded size.  A block's index lists, for every
dimension, its vectors by value, cut into segments of equal quantised value.  For a
query, segments are scored in order of falling impact, all dimensions together.
Scoring stops when the highest score that the rest could add proves that only a
few vectors can still reach the best k; those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1024
#: Quantised values per dimension.
LEVELS = 256
#: Steps in which a query's impact threshold falls to zero.
STEPS = 6


class ImpactIndex:
    """Segments of one block: vectors by quantised value, for every dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        low = vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - low) // LEVELS + 1
        level = (vectors - low) // self.step
        self.order = np.argsort(level, axis=0, kind="stable").T.astype(np.int32).copy()
        self.level = np.take_along_axis(level.T, self.order, axis=1)
        self.low = low
        self.top = level.max(axis=0)

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of all vectors that can be among the best ``k``, without ``skip``."""
        weight = np.abs(query)
        error = weight * (self.step - 1)
        # Impact of a level above the least valuable one of its dimension.
        unit = weight * self.step
        reach = (unit * self.top).max(initial=0)
        score = np.zeros(len(self.vectors), np.int64)
        score[skip] = np.iinfo(np.int64).min // 2
        done = np.zeros(len(query), np.int64)
        wanted = min(k, len(score))
        for turn in range(1, STEPS + 1):
            bar = reach - reach * turn // STEPS
            rest = error.copy()
            for d in np.flatnonzero(unit):
                levels, ids = self.level[d], self.order[d]
                # The highest value is worth most for a positive weight, the lowest for a negative one.
                if query[d] > 0:
                    stop = len(ids) - np.searchsorted(levels, -(-bar // unit[d]))
                    part = slice(len(ids) - stop, len(ids) - done[d])
                    gain = levels[part] * unit[d]
                    left = levels[len(ids) - stop - 1] if stop < len(ids) else 0
                else:
                    stop = np.searchsorted(levels, self.top[d] - -(-bar // unit[d]), "right")
                    part = slice(done[d], stop)
                    gain = (self.top[d] - levels[part]) * unit[d]
                    left = self.top[d] - levels[stop] if stop < len(ids) else 0
                if stop > done[d]:
                    score[ids[part]] += gain
                    done[d] = stop
                rest[d] += left * unit[d]
            if turn >= STEPS // 2:
                kth = np.partition(score, len(score) - wanted)[len(score) - wanted] if wanted else 0
                possible = np.flatnonzero(score + rest.sum() >= kth)
                if len(possible) <= 8 * k:
                    break
        possible = possible[~np.isin(possible, skip)]
        return possible, self.vectors[possible] @ query


def search_block(k: int):
    """A function that finds each query's best ``k`` within one block of vectors."""
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            ids = vectors.vec_id.to_numpy()
            width = max(vectors.vector.map(len).max(), queries.vector.map(len).max())
            matrix = [np.zeros((len(f), width), np.int64) for f in (vectors, queries)]
            for rows, frame in zip(matrix, (vectors, queries)):
                for i, vector in enumerate(frame.vector):
                    rows[i, :len(vector)] = vector
            index = ImpactIndex(matrix[0])
            for key, own, query in zip(queries.query_key, queries.vec_id, matrix[1]):
                places, scores = index.search(query, k, np.flatnonzero(ids == own))
                best = np.lexsort((ids[places], -scores))[:k]
                out.append(pd.DataFrame({"query_key": key, "query_id": own, "vec_id": ids[places[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("query_key", "query_id", "vec_id", "score")}, dtype="int64")

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  Shorter vectors count as filled up with zeros.  Repeated
    vectors are ranked each; repeated queries are answered once.
    """
    blocks = 1 + vectors.count() // BLOCK_VECTORS
    queries = queries.select("vec_id", "vector").distinct().withColumn("query_key", F.xxhash64("vec_id", "vector"))
    chunks = 1 + queries.count() // BLOCK_QUERIES
    spread = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.rand(3)), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asked = queries.select("query_key", "vec_id", "vector", F.pmod("query_key", F.lit(chunks)).cast("int").alias("chunk"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = spread.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInPandas(
        search_block(k), "query_key long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(1024 x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches in ``embeddings`` of every vector whose id is divisible by 100."""
    vectors = whole_numbers(read_table(spark, base_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
