"""Line frequencies and text rules against a plain count over all documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tidewater.llm import line_frequency

SCHEMA = "doc_id long, text string, site string, host string, content string, removed string, row int"


def facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def normal(line):
    return re.sub(r"[ \t-\r]+", " ", re.sub("[0-9]+", "0", line.lower())).strip(" ")


def brute_force(rows):
    held = [dict.fromkeys(filter(None, map(normal, (text or "").split("\n")))) for _, text, _ in rows]
    holders, size = defaultdict(list), Counter(site or "" for _, _, site in rows)
    for (doc_id, _, site), lines in zip(rows, held):
        for line in lines:
            holders[site or "", line].append(doc_id)
    out = []
    for (doc_id, text, site), lines in zip(rows, held):
        count = lambda x: len(x.split(" "))
        found = {x: holders[site or "", x] for x in lines}
        removed = sum(count(x) for x, ids in found.items() if len(ids) > max(10, 0.002 * size[site or ""]) and min(ids) != doc_id)
        n = facts(text or "")
        failed = n[0] < 50 or 2 * n[4] > n[0]
        out.append((doc_id, *n, failed, removed, not failed and 2 * removed <= sum(map(count, lines))))
    return sorted(out)


def made_up_rows():
    # Made-up documents: one site repeats a notice and a long passage, and some rows are odd.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefé日#") for _ in range(rng.randrange(1, 5)))
    line = lambda k: " ".join(word() for _ in range(k))
    notice, passage = "Read  our NOTICE of 2024,\tplease", line(60)
    rows = []
    for i in range(400):
        site = rng.choice(["a", "a", "b", None])
        text = "\n".join(line(rng.randrange(1, 30)) for _ in range(rng.randrange(1, 8)))
        if site == "a" and i % 3 == 0:
            text += f"\n{notice.replace('2024', str(i))}\r"
        if site == "a" and i % 5 == 0:
            text = f"{passage}\n\n{line(12)}\n{text[:20]}"
        rows.append((i, text, site))
    return rows + [(1000, None, "a"), (1001, "", "a"), (1002, " \n\t\n", None), (1003, "same line\n" * 80, "b"), (1004, "one two", "c"),
                   (1005, line(30_000), "b"), (1006, "\n".join(["x y z"] * 2 + [line(2) for _ in range(9000)]), "a")]


def test_matches_counting_everything(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "h", "c", "r", 1) for r in rows], SCHEMA).repartition(5)
    found = line_frequency.judge(docs, "site").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_words", "kept")
    expected = brute_force(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(1 for r in expected if not r[-3] and not r[-1]) > 10


def test_clean_texts_lose_only_frequent_lines(spark):
    rows = made_up_rows()
    kept = {r[0] for r in brute_force(rows) if r[-1]}
    docs = spark.createDataFrame([(*r, "h", "c", "r", 1) for r in rows + rows[:1]], SCHEMA)
    out = line_frequency.clean(docs, "site")
    assert out.columns == docs.columns
    cleaned = {r["doc_id"]: r for r in out.collect()}
    assert set(cleaned) == kept and out.count() == len(kept) + (rows[0][0] in kept)
    first = min(i for i, text, _ in rows if text and "NOTICE" in text)
    for i, text, site in rows:
        if i in kept and i % 5:
            wanted = text if i == first else "\n".join(x for x in text.split("\n") if "NOTICE" not in x)
            assert (cleaned[i]["text"], cleaned[i]["host"], cleaned[i]["removed"]) == (wanted, "h", "r")


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert line_frequency.judge(docs, "site").count() == 0 and line_frequency.clean(docs, "site").count() == 0
    text = " ".join("x" * i for i in range(1, 100))
    rows = spark.createDataFrame([(None, text, None, None, None, None, None)] * 20, SCHEMA)
    assert [r["text"] for r in line_frequency.clean(rows, "site").collect()] == [text] * 20
