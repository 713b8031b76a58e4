"""Similarity join of whole texts on word shingles with a token-group matrix.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.75.  Documents with equal sets are handled as one.

1. A set can only link if three quarters of its shingles also occur in other sets.
   Shingles are counted over all sets, packed by hash range, and only shingles of
   two or more sets are kept.
2. Two linked sets share at least one of the rarest quarter (plus one) of either's
   shingles.  Sets connected through such shingles form a group, so that no link
   leaves its group.
3. Groups are cut into blocks.  A block's union of shingles bounds how much a set
   can share with any member; only sets that reach the bound are compared with
   the block's members, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import mix, shingle_set, text_words
from tidewater.session import stage
from tidewater.sources.tables import read_table

SIMILARITY_PERCENT = 75
#: Text bytes whose shingles one task counts together.
BUCKET_BYTES = 8_000_000
#: Shingles that a task packs at a time.
PACK_SHINGLES = 500_000
#: Sets compared with one another in one step.
BLOCK_SETS = 256
#: Lists of rows up to this length are sent to all tasks; longer ones are joined by shuffle.
BROADCAST_IDS = 200_000


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal shingle sets share."""
    total = np.bitwise_xor.reduce(mix(shingles * np.uint64(0xD6E8FEB86659FD93)))
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` (null without words) and ``n_shingles`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w) for w in text_words(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "set_id", "n_shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, set_id long, n_shingles long")


def shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """``set_id``, ``shingle`` and ``sets`` for every shingle that two or more sets hold."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys, held, size = set(), [], [], 0
        for batch in batches:
            for words in text_words(batch.column(0)):
                shingles = shingle_set(words)
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                keys.append(key)
                held.append(shingles)
                size += len(shingles)
                if size >= PACK_SHINGLES:
                    yield packed(keys, held)
                    keys, held, size = [], [], 0
        if held:
            yield packed(keys, held)

    def packed(keys: list[int], held: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(held)
        owner = np.repeat(np.array(keys, np.int64), [len(h) for h in held])
        bucket = (shingles >> np.uint64(40)) % np.uint64(buckets)
        order = np.argsort(bucket.astype(np.uint16 if buckets < 65536 else np.uint32), kind="stable")
        shingles, owner, bucket = shingles[order], owner[order], bucket[order]
        rows = []
        for part in np.split(np.arange(len(order)), np.flatnonzero(np.diff(bucket)) + 1):
            own = owner[part]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            rows.append((int(bucket[part[0]]), own[first].tobytes(),
                         np.diff(np.r_[first, len(own)]).astype(np.uint32).tobytes(),
                         shingles[part].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
            ["bucket", "owners", "sizes", "shingles"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = np.frombuffer(b"".join(rows.shingles), np.uint64)
        owner = np.repeat(np.frombuffer(b"".join(rows.owners), np.int64),
                          np.frombuffer(b"".join(rows.sizes), np.uint32))
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        same = shingles[1:] == shingles[:-1]
        twice = np.r_[False, same] | np.r_[same, False]
        shingles, owner = shingles[twice], owner[twice]
        order = np.lexsort((owner, shingles))
        shingles, owner = shingles[order], owner[order]
        fresh = np.r_[True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])][:len(shingles)]
        shingles, owner = shingles[fresh], owner[fresh]
        first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][:len(shingles)])
        runs = np.diff(np.r_[first, len(shingles)])
        sets = np.repeat(runs, runs)
        return pd.DataFrame({"set_id": owner, "shingle": shingles.view(np.int64), "sets": sets})[sets > 1]

    return docs.select(F.col("text").cast("string")) \
        .mapInArrow(pack, "bucket int, owners binary, sizes binary, shingles binary") \
        .groupBy("bucket").applyInPandas(count, "set_id long, shingle long, sets long")


def candidate_sets(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Sets that can link, their shared shingles, and the rarest ones (``keys``) that links must meet in."""
    needed = F.expr(f"({SIMILARITY_PERCENT} * n_shingles + 99) div 100")
    return (shared.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("held"))
            .join(sets.select("set_id", "n_shingles").where("set_id is not null").distinct(), "set_id")
            .withColumn("n_keys", F.size("held") - needed.cast("int") + 1)
            .where("n_keys > 0")
            .select("set_id", "n_shingles", F.col("held.shingle").alias("shingles"),
                    F.slice("held.shingle", 1, F.col("n_keys")).alias("keys")))


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of each tile: one row per set with its smallest linked set and link count."""
    out = []
    for _, tile in rows.groupby("tile", sort=False):
        whole = (tile.side < 0).all()
        a, b = (tile, tile) if whole else (tile[tile.side == 0], tile[tile.side == 1])
        if not len(a) or not len(b):
            continue
        shared, opened = overlap(a, b)
        n_a, n_b = a.n_shingles.to_numpy(), b.n_shingles.to_numpy()
        linked = 100 * shared >= SIMILARITY_PERCENT * (n_a[:, None] + n_b[None, :] - shared)
        linked &= opened[:, None]
        ids = np.r_[a.set_id.to_numpy(), b.set_id.to_numpy()] if not whole else a.set_id.to_numpy()
        if whole:
            np.fill_diagonal(linked, False)
            graph = linked
        else:
            graph = np.zeros((len(ids), len(ids)), bool)
            graph[:len(a), len(a):] = linked
            graph |= graph.T
        label = ids.copy()
        far = np.iinfo(np.int64).max
        while True:
            best = np.minimum(label, np.where(graph, label[None, :], far).min(axis=1))
            if (best == label).all():
                break
            label = best
        links = graph.sum(axis=1)
        out.append(pd.DataFrame({"a": ids, "b": label, "links": links})[links > 0])
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def overlap(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shared shingle counts of all of ``a`` with all of ``b``, and which of ``a`` reach the bound.

    Sets of ``a`` whose overlap with the union of ``b`` is too small for any link
    are left at zero and not compared.
    """
    union = np.unique(np.concatenate(b.shingles.to_list()))
    needed = SIMILARITY_PERCENT * a.n_shingles.to_numpy() / 100
    places = [np.searchsorted(union, s) for s in a.shingles]
    found = [p[(p < len(union)) & (union[np.minimum(p, len(union) - 1)] == s)]
             for p, s in zip(places, a.shingles)]
    opened = np.array([len(f) for f in found]) >= needed
    total = np.zeros((len(a), len(b)), np.float32)
    inside = [np.searchsorted(union, s) for s in b.shingles]
    if opened.any():
        for start in range(0, len(union), 8192):
            width = min(8192, len(union) - start)
            m = [np.zeros((len(x), width), np.float32) for x in (a, b)]
            for matrix, rows, use in ((m[0], found, opened), (m[1], inside, None)):
                for i, p in enumerate(rows):
                    if use is None or use[i]:
                        matrix[i, p[(p >= start) & (p < start + width)] - start] = 1
            total += m[0] @ m[1].T
    return total.astype(np.int64), opened


def set_links(candidates: DataFrame) -> DataFrame:
    """Rows ``a``, ``b``, ``links``: set ``a`` is connected with ``b`` and has that many links in a tile."""
    keys = candidates.select("set_id", F.explode("keys").alias("key"))
    stars = keys.join(keys.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("n"))
                      .where("n > 1"), "key").select(F.col("set_id").alias("a"), "b")
    groups = connected_components(stars)
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    shared_tasks = max(1, groups.count() // (2 * BLOCK_SETS))
    member = (candidates.select("set_id", "n_shingles", "shingles")
              .join(groups.join(sizes, "component").withColumnRenamed("node", "set_id"), "set_id")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    side = F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return (member
            .withColumn("tile", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
            # Small groups share a task; each tile of a larger group is a task's own group.
            .withColumn("task", F.when(F.col("blocks") > 1, F.col("tile"))
                        .otherwise(F.pmod("tile", F.lit(shared_tasks))))
            .select("task", "tile", side.alias("side"), "set_id", "n_shingles", "shingles")
            .groupBy("task").applyInPandas(compare_blocks, "a long, b long, links long"))


def link_documents(docs: DataFrame) -> DataFrame:
    """Group near-identical documents.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links, itself included) and ``linked_texts`` (how many
    different shingle sets link directly with the document's own).  A null or blank
    text has no shingles and stays alone.
    """
    sets = stage(document_sets(docs))
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    candidates = stage(candidate_sets(sets, shared_shingles(docs, 1 + size // BUCKET_BYTES)))
    links = stage(set_links(candidates))
    component = connected_components(links.select("a", "b"))
    degree = links.groupBy("a").agg(F.sum("links").alias("linked_texts"))
    # The smallest document of each set, then of each component of sets.
    copies = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    classes = (copies.join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    first = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = (classes.join(first, "component").join(degree.withColumnRenamed("a", "set_id"), "set_id", "left")
             .select("set_id", "component_id", "linked_texts"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of near-identical documents, and all columns.

    Of a group, the row with the smallest hash of ``doc_id`` and ``text`` stays.
    """
    row = F.xxhash64("doc_id", "text")
    linked = stage(link_documents(docs.select(row.alias("doc_id"), "text")).select("doc_id", "component_id"))
    repeated = linked.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("row_hash"))
    dropped = linked.where("doc_id <> component_id").select(F.col("doc_id").alias("row_hash")).distinct()

    def small(ids: DataFrame) -> DataFrame:
        ids = stage(ids)
        return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    rest = docs.withColumn("row_hash", row).join(small(dropped), "row_hash", "left_anti")
    repeated = small(repeated)
    once = rest.join(repeated, "row_hash", "left_anti")
    return once.union(rest.join(repeated, "row_hash", "left_semi").dropDuplicates(["row_hash"])).select(*docs.columns)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table."""
    return link_documents(read_table(spark, base_dir, "documents"))
