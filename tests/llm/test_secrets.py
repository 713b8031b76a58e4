"""Made-up credentials are found and replaced; look-alikes stay."""

from __future__ import annotations

import hashlib
import random

from tidewater.llm import secrets

SCHEMA = "doc_id long, text string, source string, n_chars long, value string, score string"


def sample():
    """Made-up documents with their made-up credentials."""
    rng = random.Random(12)
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    prose = lambda: " ".join(rng.choices(["water", "gauge", "level", "internationalization", "counterrevolutionary", "rises"], k=30))
    rows, true = [], {}
    for i in range(300):
        text = prose()
        if i % 3 == 0:
            true[i] = digest(i)
            text += f' token = "{true[i]}" ' + prose()
        elif i % 3 == 1:
            text += f" commit {digest(i)} " + prose()
        rows.append((i, text, "src", len(text), None, "x"))
    return rows, true


def test_tells_credentials_from_lookalikes(spark):
    rows, true = sample()
    odd = [(1000, None, None, None, None, None), (1001, "", "s", 0, None, None), (0, rows[0][1], "src", rows[0][3], None, None),
           (None, 'password="' + "a1B2c3D4e5F6g7H8" + '"', None, 27, None, None), (1002, "x" * 500_000, None, None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = {(r.doc_id, r.value) for r in secrets.find_secrets(docs, "source").collect()}
    assert found == set(true.items()) | {(None, "a1B2c3D4e5F6g7H8")}
    clean = secrets.redact(docs, "source")
    assert clean.columns == docs.columns
    texts = [r.text or "" for r in clean.collect()]
    assert len(texts) == len(rows) + len(odd)
    assert not any(v in t for v in true.values() for t in texts)
    assert sum(secrets.REDACTED in t for t in texts) == len(true) + 2
    assert all(r.n_chars == len(r.text) for r in clean.where("n_chars is not null and text is not null").collect())


def test_short_and_broken_up_passwords(spark):
    # Made-up passwords, each after a word that names it.
    odd = {2000: ('set password = "Tr0ub4dor&3" now', 3, "Tr0ub4dor&3"), 2001: ("DB_PASSWORD=x7!Kq#92$mZ\nend", 0, "x7!Kq#92$mZ"),
           2002: ("{'user': 'me',\n 'passwd': 'my 4 wet+Boots'}", 3, "my 4 wet+Boots"), 2003: ('password = "required"', None, None)}
    rows, true = sample()
    docs = spark.createDataFrame(rows + [(i, text, "src", len(text), None, None) for i, (text, *_) in odd.items()], SCHEMA)
    found = {r.doc_id: (r.word, r.value) for r in secrets.find_secrets(docs, "source").collect()}
    assert {i: v for i, (_, v) in found.items() if i < 2000} == true
    assert {i: f for i, f in found.items() if i >= 2000} == {i: (w, v) for i, (_, w, v) in odd.items() if v}
    clean = {r.doc_id: r.text for r in secrets.redact(docs, "source").where("doc_id >= 2000").collect()}
    assert clean == {i: text.replace(v, secrets.REDACTED) if v else text for i, (text, _, v) in odd.items()}


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert secrets.find_secrets(docs, "source").count() == 0
    assert secrets.redact(docs, "source").count() == 0
