"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random

from tidewater.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, nth string"


def test_round_trip(spark):
    # Made-up turns built from the template's own marks and their escaped forms.
    rng = random.Random(4)
    parts = ["</s>", "[INST]", "[/INST]", "<s>", "<\\/s>", "<\\s>", "</\\s>", "</\\\\s>", "[\\INST]", "\\", "<", "[/", "s>", "\n",
             "é", "😀", "$1", " ok ", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "[INST]"]),
             "".join(rng.choices(parts, k=rng.randint(0, 9))), "x", "y") for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(1000, 0, "assistant", None, None, None), (1001, 3, "assistant", "b", None, None), (1001, 3, "assistant", "a", None, None),
             (1001, None, "user", "first", None, None), (1001, 3, "assistant", "a", None, None), (None, 0, "user", "lost", None, None),
             (1002, 0, "assistant", "w " * 200_000, None, None)]
    expected = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x, *_ in rows if c == conv))
        turns = "".join(f"{r}\n{x}\n" for *_, r, x in own)
        loss = "".join(x for *_, r, x in own if r == "assistant")
        expected[conv] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    found = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected
    assert len(found) == len(expected)


def test_empty_table(spark):
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
