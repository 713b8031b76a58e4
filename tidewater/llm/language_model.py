"""Score documents with a bigram language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: the bigram's and the
word's maximum-likelihood estimates and a uniform one.  The mixture weights depend on
how frequent the preceding word is.  They are learned by expectation-maximisation on
documents kept out of the counts.

Documents are tokenized once, into packs of many documents.  Each pack asks for the
counts of its distinct words and bigrams, which are spread over buckets by hash.  A
bucket adds up the packs' own counts and answers every pack.  So even the most common
word or bigram reaches its bucket once per pack, however often it occurs, and a
document is scored in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix, text_words
from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Text bytes whose words and bigrams one bucket counts, and tokens of a pack.
BUCKET_BYTES = 16_000_000
PACK_TOKENS = 500_000
#: Of ten parts of the documents, part 0 is held out, part 1 teaches the weights.
HELD_OUT, WEIGHING, OTHERS = 0, 1, 2
#: Preceding words are grouped by the power of two of their count.
GROUPS = 60
END = np.uint64(0x5851F42D4C957F2D)
_U = np.uint64
_BIGRAM = _U(1)  # lowest bit of a bigram's key; a word's has none
#: Bits of a key that tell the few million keys of one bucket apart.
_KEY = _U((1 << 48) - 1)


def role_of(doc_id: int | None) -> int:
    """Whether a document is held out, teaches the weights, or is counted only."""
    return min(crc32(b"" if doc_id is None else str(doc_id).encode()) % 10, OTHERS)


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes, if their high bytes are mostly alike."""
    return compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def restore(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def squeeze_sorted(hashes: np.ndarray) -> bytes:
    """Ascending hashes as the steps between them, which are smaller."""
    return squeeze(np.diff(hashes, prepend=_U(0)))


def restore_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(restore(data, _U), dtype=_U)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into packs of one role: their ids, lengths, words and places of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, sizes = {r: [] for r in (HELD_OUT, WEIGHING, OTHERS)}, dict.fromkeys((HELD_OUT, WEIGHING, OTHERS), 0)
        for batch in batches:
            for doc_id, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1))):
                role = role_of(doc_id)
                held[role].append((doc_id, np.append(words, END)))
                sizes[role] += len(words) + 1
                if sizes[role] >= PACK_TOKENS:
                    yield packed(number, role, held[role])
                    number, held[role], sizes[role] = number + 1, [], 0
        for role in held:
            if held[role]:
                yield packed(number, role, held[role])
                number += 1

    def packed(number: int, role: int, held: list[tuple]) -> pa.RecordBatch:
        words, places = np.unique(np.concatenate([t for _, t in held]), return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([role], pa.int32()), pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
             pa.array([np.array([len(t) for _, t in held], np.uint32).tobytes()]),
             pa.array([squeeze_sorted(words)]), pa.array([squeeze(places.astype(np.uint32))])],
            ["pack", "role", "ids", "sizes", "words", "places"])

    return docs.mapInArrow(run, "pack long, role int, ids array<long>, sizes binary, words binary, places binary")


class Pack:
    """The tokens of a pack, and its distinct words and bigrams in the order of their buckets."""

    def __init__(self, words: bytes, places: bytes, buckets: int) -> None:
        hashes = restore_sorted(words)
        word = restore(places, np.uint32).astype(np.int64)
        end = np.searchsorted(hashes, END)
        before = np.r_[end, word[:-1]]  # a document's first word follows an end
        pairs, bigram, n = np.unique(before << 32 | word, return_inverse=True, return_counts=True)
        pair_hashes = mix(mix(hashes[pairs >> 32]) + hashes[pairs & 0xFFFFFFFF])
        keys = np.r_[hashes & ~_BIGRAM, pair_hashes | _BIGRAM]
        bucket = (mix(keys) >> _U(8)) % _U(buckets)
        keys &= _KEY
        order = np.lexsort((keys, bucket))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys, self.bucket = keys[order], bucket[order].astype(np.int64)
        self.counts = np.r_[np.bincount(word), n][order].astype(np.uint32)
        #: For every token: places of the word before it, of itself, and of both together.
        self.before, self.word, self.bigram = place[before], place[word], place[len(hashes) + bigram]


def count_requests(packs: DataFrame, buckets: int) -> DataFrame:
    """Every pack's words and bigrams with their counts in it, one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, role, words, places = (c[row].as_py() for c in batch.columns)
                pack = Pack(words, places, buckets)
                first = np.flatnonzero(np.r_[True, np.diff(pack.bucket) > 0])
                cuts = list(zip(first, np.r_[first[1:], len(pack.keys)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pack.bucket[first]), pa.array([number] * len(cuts)), pa.array([role] * len(cuts), pa.int32()),
                     pa.array([squeeze_sorted(pack.keys[a:b]) for a, b in cuts]), pa.array([squeeze(pack.counts[a:b]) for a, b in cuts])],
                    ["bucket", "pack", "role", "keys", "counts"])

    return packs.select("pack", "role", "words", "places").mapInArrow(
        run, "bucket long, pack long, role int, keys binary, counts binary")


def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Answer the requests to one bucket with the counts over all training documents.

    Packs that teach the weights also get the counts without their own part (``others``).
    The first row also carries the bucket's tokens, distinct words, and tokens without that part.
    """
    asked = [restore_sorted(k) for k in rows["keys"]]
    sizes = [len(k) for k in asked]
    role = np.repeat(rows.role.to_numpy(), sizes)
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([restore(c, np.uint32) for c in rows.counts])
    training = np.bincount(place, counts * (role != HELD_OUT)).astype(np.int64)
    others = np.bincount(place, counts * (role == OTHERS)).astype(np.int64)
    parts = np.split(place, np.cumsum(sizes)[:-1])
    word = keys & _BIGRAM == 0
    none = [0] * (len(rows) - 1)
    return pd.DataFrame({
        "pack": rows.pack, "bucket": rows.bucket, "training": [squeeze(training[p]) for p in parts],
        "others": [squeeze(others[p]) if r == WEIGHING else None for p, r in zip(parts, rows.role)],
        "tokens": [training[word].sum(), *none], "types": [(training[word] > 0).sum(), *none],
        "other_tokens": [others[word].sum(), *none]})


def in_order(answers: pd.DataFrame, column: str) -> np.ndarray:
    """The counts of a pack's words and bigrams, in its own order."""
    return np.concatenate([restore(c, np.int64) for c in answers.sort_values("bucket")[column]])


def estimates(pack: Pack, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: group of the word before it, its bigram's estimate and its own."""
    before = counts[pack.before]
    return (np.ceil(np.log2(before + 1)).astype(np.int64), counts[pack.bigram] / np.maximum(before, 1),
            counts[pack.word] / max(tokens, 1))


def learn_weights(packs: DataFrame, answers: DataFrame, buckets: int, tokens: int, types: int) -> np.ndarray:
    """Mixture weights of bigram, word and uniform estimate per group of preceding words."""
    def rounded(estimate: np.ndarray) -> np.ndarray:
        return np.where(estimate > 0, np.round(4 * np.log2(np.maximum(estimate, 1e-30))), -999).astype(np.int64)

    def tally(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pack = Pack(packed.words[0], packed.places[0], buckets)
        group, bigram, word = estimates(pack, in_order(answers, "others"), tokens)
        return pd.DataFrame({"group": group, "bigram": rounded(bigram), "word": rounded(word)}).value_counts().rename("n").reset_index()

    table = packs.where(F.col("role") == WEIGHING).groupBy("pack").cogroup(
        answers.where(F.col("others").isNotNull()).groupBy("pack")).applyInPandas(
        tally, "group long, bigram long, word long, n long").groupBy("group", "bigram", "word").agg(F.sum("n").alias("n")).toPandas()
    weights = np.tile([0.3, 0.6, 0.1], (GROUPS, 1))
    for group, rows in table.groupby("group"):
        n = rows.n.to_numpy(float)
        likely = np.stack([*(np.where(rows[c] > -999, 2.0 ** (rows[c] / 4), 0) for c in ("bigram", "word")),
                           np.full(len(rows), 1 / (types + 1))], axis=1)
        own = weights[group]
        for _ in range(50):
            share = own * likely
            share /= share.sum(axis=1, keepdims=True)
            # One imagined token per estimate keeps every weight above zero.
            own = (n @ share + 1) / (n.sum() + 3)
        weights[group] = own
    weights[0, 0] = 0  # no bigram begins with a word never seen in training
    weights[0] /= weights[0].sum()
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model learned from nine tenths of the texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A text's tokens
    are its words and one end.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single
    words with 0.1 added to each count) and ``score``.  A null or blank text is its
    end alone.  Repeated rows count in training each time and score the same.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    packs = stage(pack_documents(docs))
    answers = stage(count_requests(packs, buckets).groupBy("bucket").applyInPandas(
        add_counts, "pack long, bucket long, training binary, others binary, tokens long, types long, other_tokens long"))
    tokens, types, other_tokens = (n or 0 for n in answers.agg(*[F.sum(c) for c in ("tokens", "types", "other_tokens")]).first())
    weights = learn_weights(packs, answers, buckets, other_tokens, types)

    def score(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pack, counts = Pack(packed.words[0], packed.places[0], buckets), in_order(answers, "training")
        group, bigram, word = estimates(pack, counts, tokens)
        mixed = weights[group, 0] * bigram + weights[group, 1] * word + weights[group, 2] / (types + 1)
        count = counts[pack.word]
        sizes = np.frombuffer(packed.sizes[0], np.uint32).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "doc_id": pd.array([None if d is None or d != d else int(d) for d in packed.ids[0]], "Int64"),
            "held_out": bool(packed.role[0] == HELD_OUT), "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first), "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10((count + 0.1) / (tokens + 0.1 * (types + 1))), first),
            "score": np.add.reduceat(np.log10(mixed), first)})

    return packs.groupBy("pack").cogroup(answers.select("pack", "bucket", "training").groupBy("pack")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_documents(read_table(spark, base_dir, "documents"))
