"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidewater.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, score string"


def brute_force(rows, min_count, longest, best):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: c for p, c in found.items() if c >= min_count and len(p) > 1}
        scored = []
        for phrase, a in often.items():
            around = [q for q, c in often.items() if len(q) > len(phrase) and c >= a and any(
                q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if not around:
                score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def mined(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, collocations.mine_phrases(docs, **settings).collect()))


def test_matches_counting_everything(spark):
    # Made-up texts: few words, so that phrases repeat and overlap, with odd separators between them.
    rng = random.Random(5)
    vocabulary = ["New", "york", "CITY", "a", "b", "é", "É", "日本", "x-y", "(z)", " "]
    gaps = [" "] * 30 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "?! "]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(k))
    passage = text(60)
    rows = [(i, text(rng.randrange(0, 40)), rng.choice(["en", "de", None])) for i in range(300)]
    rows += [(i, text(3) + passage, "en") for i in range(300, 360)]
    rows += [(400, None, "en"), (401, "", None), (402, " .\n", "fr"), (403, "only once", "fr"), (404, "a " * 30_000, "de"), (405, text(20_000), "en")]
    rows += [rows[0]] * 5
    for settings in ({"min_count": 20, "longest": 5, "best": 2000}, {"min_count": 60, "longest": 3, "best": 7}):
        expected = brute_force(rows, **settings)
        assert len(expected) > 8
        assert mined(spark, rows, **settings) == expected


def test_repeated_texts_share_their_chunks():
    passage = ("the tide gauge at the old harbour wall reads two metres above the mean level of the year " * 3).encode()
    import pyarrow as pa
    texts = pa.record_batch({"lang": ["en", "en"], "text": [passage.decode() + "and falls", "So, today " + passage.decode()]})
    chunks = pa.Table.from_batches(collocations.cut_chunks(5)(iter([texts]))).column("chunk").to_pylist()
    assert len(chunks) - len(set(chunks)) >= 3


def test_nothing_frequent(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, "one two", "en"), (2, None, None)]) == []
