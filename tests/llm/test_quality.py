"""The classifier agrees with labels that it has not seen, and odd rows are judged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.llm import quality
from tidewater.sources.tables import read_table

DOCS = "doc_id long, text string, source string, lang string, keep string, site_host string"
LABELS = "doc_id long, quality int, toxic int, text string"


def test_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    judged = quality.with_quality(docs, labels.where("doc_id % 3 > 0"), "source", "lang")
    rows = judged.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", "toxic", "keep").collect()
    clean = [r for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r for r in rows if r.quality == 0]
    toxic = [r for r in rows if r.quality == 1 and r.toxic == 1]
    assert sum(r.keep for r in clean) >= 0.99 * len(clean)
    assert sum(not r.keep for r in bad) >= 0.97 * len(bad)
    # Some toxic words of the rarer languages are in too few labelled texts to be learned.
    assert sum(not r.keep for r in toxic) >= 0.75 * len(toxic)


def test_toxic_words_of_a_rare_language(spark, monkeypatch):
    # Made-up texts: one in a hundred toxic ones is in the second language, with toxic words of its own.
    monkeypatch.setattr(quality, "LABELLED_DOCUMENTS", 300)
    rows = [(i, f"{'grimble snarf' if i % 3 == 0 else 'calm'} water {i}", "s", "en", None, None) for i in range(2400)]
    rows += [(i, f"{'zorgo malvo' if i % 10 == 0 else 'agua'} clara {i}", "s", "es", None, None) for i in range(3000, 3080)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.selectExpr("doc_id", "1 as quality", "int(text rlike 'snarf|malvo') as toxic")
    more = spark.createDataFrame([(9000, "zorgo malvo", "s", "es", None, None), (9001, "agua", "s", "es", None, None),
                                  (9002, "grimble snarf", "s", "sv", None, None), (9003, "grimble snarf", "s", None, None, None)], DOCS)
    judged = quality.with_quality(docs.union(more), labels, "source", "lang").join(labels, "doc_id", "left")
    for r in judged.collect():
        assert r.keep == (r.toxic == 0 if r.toxic is not None else r.doc_id == 9001), r


def test_words_of_a_copied_toxic_text_are_not_toxic(spark):
    # Made-up texts: one toxic text has forty copies, and a few clean texts share a rare word with it.
    mean = ["grimble", "snarf", "vroggy", "plonk"]
    rows = [(i, f"calm water {i} {mean[i % 4]} {mean[i // 4 % 4]}" if i % 10 == 0 else f"calm water {i}") for i in range(3000)]
    rows += [(4000 + i, f"harbour lantern sextant quay grimble vroggy copy{i}") for i in range(40)]
    rows += [(5000 + i, f"the {word} at dusk {i}") for i, word in enumerate(["lantern", "sextant", "quay"])]
    held_out = [(6000, "a harbour lantern and a sextant on the quay"), (6001, "you snarf")]
    docs = spark.createDataFrame([(i, text, "s", "en", None, None) for i, text in rows + held_out], DOCS)
    labels = docs.where("doc_id < 6000").selectExpr("doc_id", "1 as quality", "int(text rlike 'grimble|snarf|vroggy|plonk') as toxic")
    judged = quality.with_quality(docs, labels, "source", "lang").join(labels, "doc_id", "left")
    for r in judged.collect():
        assert r.keep == (r.toxic == 0 if r.toxic is not None else r.doc_id == 6000), r


def test_sites_shrink_toward_their_host(spark):
    # Made-up evidence: a bad host, a path with one document, and a good host.
    rows = [("bad", "a", -3.0)] * 200 + [("bad", "b", 3.0)] + [("good", "a", 3.0)] * 400
    rates, overall = quality.site_rates(spark.createDataFrame(rows, "site_host string, site_path string, log_odds double"))
    rate = {(r.site_host, r.site_path): r.site_rate for r in rates.collect()}
    assert rate["bad", "a"] < rate["bad", "b"] < overall < rate["good", "a"]


def test_paths_count_where_hosts_are_alike(spark):
    # Made-up evidence: every host has a good and a bad path.
    rows = [(f"h{h}", path, odds) for h in range(20) for path, odds in (("good", 3.0), ("bad", -3.0)) for _ in range(500)]
    rows += [("h0", "new", 0.0)]
    rates, overall = quality.site_rates(spark.createDataFrame(rows, "site_host string, site_path string, log_odds double"))
    found = {(r.site_host, r.site_path): r.site_rate for r in rates.collect()}
    assert abs(overall - 0.5) < 0.01 and abs(found["h0", "new"] - 0.5) < 0.05
    assert all(rate > 0.9 if path == "good" else rate < 0.1 for (_, path), rate in found.items() if path != "new")
    # Alike paths stay near their host's rate, however few documents they have.
    rows = [(f"h{h}", f"p{i % 50}", 3.0 if (i // 50 + i) % 10 else -3.0) for h in range(5) for i in range(500)]
    rates, overall = quality.site_rates(spark.createDataFrame(rows, "site_host string, site_path string, log_odds double"))
    assert all(abs(r.site_rate - overall) < 0.1 for r in rates.collect())


def test_a_bad_path_changes_what_is_kept(spark):
    # Made-up texts: labelled ones teach good and bad words, and mixed texts stand on a good and on a bad path.
    good, bad = "the river rose slowly past the old bridge", "buy cheap pills now click here click here"
    rows = [(i, f"{good if i % 2 else bad} {i}", "s", "good" if i % 2 else "bad", None, None) for i in range(2000)]
    mixed = [" ".join(good.split()[:k] + bad.split()[k:]) for k in range(1, 8)]
    rows += [(5000 + 2 * i + j, text, "s", path, None, None) for i, text in enumerate(mixed) for j, path in enumerate(("good", "bad"))]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.where("doc_id < 2000").selectExpr("doc_id", "int(doc_id % 2) as quality", "0 as toxic")
    judged = {r.doc_id: r for r in quality.with_quality(docs.withColumn("spoken", F.lit("en")), labels, "source", "lang", "spoken").where("doc_id >= 5000").collect()}
    pairs = [(judged[i], judged[i + 1]) for i in range(5000, 5000 + 2 * len(mixed), 2)]
    assert all(on_good.site_rate > 0.8 > 0.2 > on_bad.site_rate and on_good.quality_score >= on_bad.quality_score for on_good, on_bad in pairs)
    assert any(on_good.keep and not on_bad.keep for on_good, on_bad in pairs)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, "x", "y"), (1, "", "s", None, None, None), (None, "fine words here", "s", "en", None, None),
                                  (3, "word " * 300_000, "s", "en", None, None)], DOCS)
    labels = spark.createDataFrame([(1, None, None, None), (None, 1, 0, None)], LABELS)
    rows = quality.with_quality(docs, labels, "source", "lang").collect()
    assert len(rows) == 4 and all(r.keep for r in rows)
    assert quality.with_quality(docs.where("false"), labels.where("false"), "source", "lang").count() == 0
    assert quality.with_quality(docs, labels, "source", "lang").where(F.col("quality_score").isNull()).count() == 0
