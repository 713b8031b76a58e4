"""Tokenizing text lines the way a JVM ``String.split(" ")`` does.

Lines split on the space character U+0020 only.  Leading and inner empty
tokens are kept; trailing empty tokens are dropped.  So an empty line gives
one empty token, a line of only spaces gives none, and ``"a  b  "`` gives
``a``, ``""``, ``b``.  Tokens are compared exactly: no case folding, no
punctuation stripping, no Unicode normalization.

Spark's ``split`` keeps trailing empty tokens, so the line is right-trimmed
of spaces first (``rtrim`` with no argument trims U+0020 only) and a
non-empty line of only spaces maps to an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_space_split(line: Column) -> Column:
    """Tokens of a line split on single spaces, trailing empty tokens dropped."""
    trimmed = F.rtrim(line)
    return (F.when((line != F.lit("")) & (trimmed == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
