"""Judge document quality from its text and from the site it comes from.

A logistic classifier scores how a text is written: symbols, capitals, table bars,
repetition.  Terms learned for each language mark toxic texts; they are weighed together, so
that words of a toxic text with many copies do not pass for toxic ones.  Sites are judged by hierarchical
empirical Bayes: a host's rate of good documents is shrunk toward the global rate,
and a path's toward its host's, the more the fewer documents there are.  How strongly
follows from how much hosts differ.  The path's rate then replaces the global one as
the prior of each of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Labelled documents of each language that the classifier is fitted on, about, at most.
LABELLED_DOCUMENTS = 10_000
#: A toxic term is this many times likelier in a language's toxic documents, and in this share of
#: them (and this many), so that chance words of a few copied documents stay out.
TERM_LIFT, TERM_SHARE, TERM_DOCUMENTS = 20, 0.02, 4
#: A term counts only if it has this weight beside the other terms, because words that merely stand
#: in many copies of a toxic text tell nothing that its toxic terms do not.
TERM_WEIGHT = 0.5
#: Summed log likelihood ratio of its terms from which a text is toxic.
TOXIC_EVIDENCE = 4.2
#: Terms used for each language, at most.
TERMS = 2_000
#: Site tables up to this many rows are sent to all tasks; larger ones are joined by shuffle.
BROADCAST_SITES = 50_000
MARKS = "!$%&*#@^~+=<>{}\\_"
EDGES = MARKS + ".,;:?()[]|\"'-"
FEATURES = 9
#: Stands for all languages together.
ALL = "*"


def features(text: str) -> list[float]:
    """How a text is written, as shares of its words."""
    words = text.split()
    n = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    return [1.0, min(1.0, sum(map(text.count, MARKS)) / n), sum(map(str.isupper, words)) / n, min(1.0, 4 * text.count("|") / n),
            min(1.0, 3 * sum(map(eq, words, words[1:])) / n), sum(map(eq, words, words[2:])) / n, 1 - len(set(lines)) / max(1, len(lines)),
            min(1.0, len(text) / n / 40), sum(map(text.count, "0123456789")) / max(1, len(text))]


def terms(text: str) -> set[str]:
    """Distinct words without case and surrounding marks."""
    return {w.strip(EDGES) for w in set(text.lower().split())}


@dataclass
class Classifier:
    """Fitted weights, and toxic terms with their log likelihood ratios.

    ``toxic_terms`` has the terms of each language, and under ``ALL`` those of all
    documents together, which judge a language without terms of its own.
    """

    weights: np.ndarray
    toxic_terms: dict[str, dict[str, float]]

    def score(self, text: str | None, language: str | None) -> tuple[float, float]:
        """Log odds that a text is good, and the evidence that it is toxic."""
        text = text or ""
        known = self.toxic_terms.get(language or "") or self.toxic_terms.get(ALL)
        return (float(np.clip(np.dot(self.weights, features(text)), -12, 12)),
                sum(known[t] for t in known.keys() & terms(text)) if known else 0.0)


def fit(docs: DataFrame, labels: DataFrame, language: str) -> Classifier:
    """Fit on a bounded, hash-ordered sample of each language's labelled documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0, 1 or null).  Without both
    good and bad documents every text counts as good.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language"))
    order = F.xxhash64("doc_id")
    labelled = stage(labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                     .agg(F.max("quality").cast("int").alias("quality"), F.max("toxic").cast("int").alias("toxic"))
                     .join(texts.select("doc_id", "language").distinct(), "doc_id"))
    # Of n documents in hash order, about the first LABELLED_DOCUMENTS have hashes below this share of the range.
    share = order / 2.0 ** 64 + 0.5
    chosen = stage(labelled.join(F.broadcast(labelled.groupBy("language").agg(F.count("*").alias("n"))), "language")
                   .where(share * F.col("n") <= LABELLED_DOCUMENTS).drop("n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([features(t) for t in texts], pa.list_(pa.float64())),
                 pa.array([sorted(terms(t)) for t in texts], pa.list_(pa.string()))],
                ["doc_id", "language", "quality", "toxic", "features", "terms"])

    known = stage(texts.join(F.broadcast(chosen), ["doc_id", "language"]).select("doc_id", "language", "quality", "toxic", "text")
                  .mapInArrow(run, "doc_id long, language string, quality int, toxic int, features array<double>, terms array<string>"))
    rows = known.where("quality is not null").orderBy(order).limit(LABELLED_DOCUMENTS).select("quality", "features").collect()
    good = np.array([r.quality for r in rows], float)
    weights = np.zeros(FEATURES)
    weights[0] = 12.0
    if 0 < good.sum() < len(good):
        weights = logistic(np.array([r.features for r in rows]), good)
    return Classifier(weights, toxic_terms(known))


def toxic_terms(known: DataFrame) -> dict[str, dict[str, float]]:
    """Toxic terms of each language, and of all together, with their log likelihood ratios.

    ``known`` has ``language``, ``toxic`` and ``terms`` of labelled documents.
    """
    counts = [F.expr("count_if(toxic = 1)").alias("toxic_docs"), F.expr("count_if(toxic = 0)").alias("clean_docs")]
    sums = [F.sum(c).alias(c) for c in ("toxic_docs", "clean_docs")]
    whole = F.lit(ALL).alias("language")
    found = stage(known.select("language", "toxic", F.explode("terms").alias("term")).where("term <> ''")
                  .groupBy("language", "term").agg(*counts).where("toxic_docs + clean_docs > 0"))
    sizes = known.groupBy("language").agg(*counts)
    sizes = sizes.union(sizes.groupBy(whole).agg(*sums)).toDF("language", "toxic", "clean")
    found = found.union(found.groupBy(whole, "term").agg(*sums))
    lift = F.col("toxic_docs") / F.greatest("toxic", F.lit(1)) / ((F.col("clean_docs") + 1) / F.greatest("clean", F.lit(1)))
    first = Window.partitionBy("language").orderBy(F.desc("toxic_docs"), "term")
    likely = (found.join(F.broadcast(sizes), "language")
              .where((F.col("toxic_docs") >= F.greatest(F.lit(TERM_DOCUMENTS), TERM_SHARE * F.col("toxic"))) & (lift >= TERM_LIFT))
              .select("language", "term", F.log(lift).alias("ratio"), F.row_number().over(first).alias("place")).where(F.col("place") <= TERMS))
    likely = stage(likely)
    ratios: dict[str, dict[str, float]] = {}
    for r in likely.join(term_weights(known, likely), ["language", "term"]).where(F.col("weight") >= TERM_WEIGHT).collect():
        ratios.setdefault(r.language, {})[r.term] = r.ratio
    return ratios


def term_weights(known: DataFrame, likely: DataFrame) -> DataFrame:
    """Weight of every term of ``likely`` when all terms of its language are fitted together.

    Documents that hold the same terms count as one row with their number.  The terms of
    all languages together are fitted on ``LABELLED_DOCUMENTS`` documents, about, at most.
    """
    labelled = known.where("toxic is not null")
    some = (F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) * known.count() <= LABELLED_DOCUMENTS
    labelled = labelled.select("language", "toxic", "terms").union(labelled.where(some).select(F.lit(ALL), "toxic", "terms"))
    held = F.sort_array(F.array_intersect("terms", "candidates")).alias("held")
    patterns = (labelled.join(likely.groupBy("language").agg(F.collect_list("term").alias("candidates")), "language")
                .groupBy("language", "toxic", held).count())

    def fit_together(rows: pd.DataFrame) -> pd.DataFrame:
        place = {term: i for i, term in enumerate(sorted(set().union(*rows["held"])), 1)}
        x = np.zeros((len(rows), len(place) + 1))
        x[:, 0] = 1
        for row, found in zip(x, rows["held"]):
            row[[place[term] for term in found]] = 1
        weights = logistic(x, rows["toxic"].to_numpy(float), rows["count"].to_numpy(float))
        return pd.DataFrame({"language": rows["language"].iloc[0], "term": list(place), "weight": weights[1:]})

    return patterns.groupBy("language").applyInPandas(fit_together, "language string, term string, weight double")


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray | float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge; row i stands for ``counts[i]`` equal ones."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 0.05)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (counts * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def judge(docs: DataFrame, classifier: Classifier, host: Column, path: Column, language: str) -> DataFrame:
    """``docs`` with ``log_odds``, ``toxic_evidence``, ``site_host`` and ``site_path`` added."""
    place, spoken = docs.columns.index("text"), docs.columns.index(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [classifier.score(*row) for row in zip(batch.column(place).to_pylist(), batch.column(spoken).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in scores], pa.float64()), pa.array([t for _, t in scores], pa.float64())],
                [*batch.schema.names, "log_odds", "toxic_evidence"])

    schema = docs.withColumns({"log_odds": F.lit(0.0), "toxic_evidence": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(run, schema).withColumns({
        "site_host": F.coalesce(host.cast("string"), F.lit("")), "site_path": F.coalesce(path.cast("string"), F.lit(""))})


def prior_weight(spread: float, noise: float, groups: int, documents: int) -> float:
    """How many documents a prior weighs, given how far groups lie from it.

    ``spread`` is the sum of squared differences, each divided by its group's documents;
    chance alone gives ``noise`` per group.  The less groups differ beyond that, the more
    the prior weighs.
    """
    excess = (spread - noise * groups) / max(documents, 1)
    return min(max(noise / max(excess, 1e-9), 5.0), 1e5)


def site_rates(judged: DataFrame) -> tuple[DataFrame, float]:
    """The rate of good documents of every path (``site_rate``), and of all documents.

    A path's rate shrinks toward its host's, and a host's toward the rate of all.  How
    strongly is estimated for each step by itself: hosts can be alike and their paths not.
    """
    good = 1 / (1 + F.exp(-F.col("log_odds")))
    paths = stage(judged.groupBy("site_host", "site_path").agg(F.count("*").alias("n"), F.sum(good).alias("good")))
    hosts = paths.groupBy("site_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    n, total, count = paths.agg(F.sum("n"), F.sum("good"), F.countDistinct("site_host")).first()
    rate = min(max((total or 0) / max(n or 0, 1), 1e-4), 1 - 1e-4)
    spread = hosts.agg(F.sum(F.pow(F.col("host_good") - rate * F.col("host_n"), 2) / F.col("host_n"))).first()[0] or 0.0
    host_weight = prior_weight(spread, rate * (1 - rate), max(count - 1, 1), n or 0)
    placed = paths.join(hosts, "site_host")
    own_rate = F.col("host_good") / F.col("host_n")
    spread, noise, path_count = placed.agg(
        F.sum(F.pow(F.col("good") - own_rate * F.col("n"), 2) / F.col("n")), F.sum(own_rate * (1 - own_rate) * F.col("n")), F.count("*")).first()
    path_weight = prior_weight(spread or 0.0, max((noise or 0.0) / max(n or 0, 1), 1e-4), max(path_count - count, 1), n or 0)
    host_rate = (F.col("host_good") + host_weight * rate) / (F.col("host_n") + host_weight)
    return placed.select(
        "site_host", "site_path", ((F.col("good") + path_weight * host_rate) / (F.col("n") + path_weight)).alias("site_rate")), rate


def with_quality(docs: DataFrame, labels: DataFrame, host: str, path: str, language: str = "lang") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1), ``toxic_evidence``, ``site_rate`` and ``keep`` added.

    ``host`` and ``path`` name the columns that tell where a document comes from, and
    ``language`` the one with its language.  A document is kept if its score is at least
    a half and it shows too little evidence of being toxic.  Null sites form a site of
    their own, and null languages a language; a null text counts as empty; repeated rows
    are judged each.
    """
    added = ["quality_score", "toxic_evidence", "site_rate", "keep"]
    docs = docs.drop("log_odds", "site_host", "site_path", *added)
    classifier = fit(docs, labels, language)
    slim = docs.select(F.col("text").cast("string").alias("text"), F.col(host).alias("host"), F.col(path).alias("path"),
                       F.col(language).alias("language"))
    sites, rate = site_rates(judge(slim, classifier, F.col("host"), F.col("path"), "language"))
    sites = stage(sites)
    if sites.count() <= BROADCAST_SITES:
        sites = F.broadcast(sites)
    prior = F.log(F.col("site_rate") / (1 - F.col("site_rate"))) - float(np.log(rate / (1 - rate)))
    score = 1 / (1 + F.exp(-(F.col("log_odds") + prior)))
    judged = judge(docs, classifier, F.col(host), F.col(path), language).join(sites, ["site_host", "site_path"])
    return judged.select(*docs.columns, score.alias("quality_score"), "toxic_evidence", "site_rate",
                         ((score >= 0.5) & (F.col("toxic_evidence") < TOXIC_EVIDENCE)).alias("keep"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table: source as the host, language as the path."""
    judged = with_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), "source", "lang")
    return judged.select("doc_id", "source", "lang", "quality_score", "toxic_evidence", "site_rate", "keep")
