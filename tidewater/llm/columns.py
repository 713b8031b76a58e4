"""Keep a table's other columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "_other_columns"


def with_only(docs: DataFrame, used: Sequence[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` keeps of ``docs``, with all columns of ``docs`` in their order.

    ``step`` sees the columns in ``used`` and one struct with all others, so that what it
    adds cannot clash with them.
    """
    others = [c for c in docs.columns if c not in used]
    if not others:
        return step(docs).select(*docs.columns)
    seen = docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in others]).alias(OTHERS))
    return step(seen).select(*[F.col(c) if c in used else F.col(f"{OTHERS}.`{c}`").alias(c) for c in docs.columns])
