"""User-defined functions: scalar maps, per-task setup, combiners and table functions.

User code is vectorized over Arrow batches (pandas UDFs, ``mapInPandas``,
``applyInPandas``) rather than called once per row.  Built-in column
expressions remain the fast path; these are for logic the built-ins cannot
say.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Keys for which one task holds accumulators before it passes them on.
MAX_OPEN_KEYS = 100_000


def scalar(fn: Callable[[pd.Series], pd.Series | pd.DataFrame],
           return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a pandas function as a vectorized column function."""
    return F.pandas_udf(fn, returnType=return_type)


def double_value(values: pd.Series) -> pd.Series:
    """Twice each value, widened to 64 bits so it cannot wrap; null stays null."""
    return values.astype("Int64") * 2


def pair_value(values: pd.Series) -> pd.DataFrame:
    """Each value paired with itself, as a struct of ``first`` and ``second``."""
    v = values.astype("Int32")
    return pd.DataFrame({"first": v, "second": v})


double_udf = scalar(double_value, T.LongType())
pair_udf = scalar(pair_value, T.StructType([T.StructField("first", T.IntegerType()),
                                            T.StructField("second", T.IntegerType())]))


def map_values(events: DataFrame, value: str = "value", seq: str = "seq") -> DataFrame:
    """seq, doubled, pair: the scalar user functions applied to each value."""
    return events.select(seq, double_udf(F.col(value)).alias("doubled"),
                         pair_udf(F.col(value)).alias("pair"))


class TaskResource:
    """A per-task resource: opened once per task, closed when the task ends."""

    def __init__(self, name: str):
        self.name = name
        self.opened = False

    def open(self):
        self.opened = True
        return self

    def close(self):
        self.opened = False


def _task_name() -> str:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"task-{ctx.stageId()}-{ctx.partitionId()}.{ctx.attemptNumber()}"


def tag_with_task(events: DataFrame, value: str = "value", seq: str = "seq",
                  name_prefix: str = "") -> DataFrame:
    """Tag each value with the name of the task processing it.

    The function is set up once per task (``open``), applied to every Arrow
    batch of the task, and torn down when its input ends (``close``), even on
    failure.  Output: seq, value, task_name, text = ``<task name>=<value>``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = TaskResource(name_prefix + _task_name()).open()
        try:
            for pdf in batches:
                vals = pdf[value].astype("Int64")
                text = resource.name + "=" + vals.astype("string").fillna("null")
                yield pd.DataFrame({seq: pdf[seq], value: pdf[value].astype("Int32"),
                                    "task_name": resource.name, "text": text.astype(object)})
        finally:
            resource.close()

    schema = f"{seq} bigint, {value} int, task_name string, text string"
    return events.select(seq, value).mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], order: str | list[str], value: str,
                  combine: Callable[[object, object], object], out_type: str,
                  create: Callable[[object], object] = lambda v: v) -> DataFrame:
    """Fold each group's values in order with a user binary combiner.

    ``create`` turns the group's first value into the accumulator (by default the
    value itself) and ``combine`` adds each later value to it.  Use it for combiners
    that no built-in aggregate expresses.  Spark brings the rows of a group together,
    in order, and a task folds one group after the other as the rows pass by: it holds
    one accumulator, however many groups there are and however long they are.  Tuples
    become structs when ``out_type`` is one.
    """
    order = [order] if isinstance(order, str) else list(order)
    schema = T.StructType.fromDDL(f"{_fields(df, keys)}, result {out_type}")
    result = schema["result"].dataType
    names = result.fieldNames() if isinstance(result, T.StructType) else None

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)

        def packed(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            if names:
                columns[-1] = [dict(zip(names, acc)) if isinstance(acc, tuple) else acc for acc in columns[-1]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types)], schema=types)

        group, acc = None, None
        for batch in batches:
            done = []
            *own, values = [column.to_pylist() for column in batch.columns]
            for key, v in zip(zip(*own), values):
                if key == group:
                    acc = combine(acc, v)
                else:
                    if group is not None:
                        done.append((*group, acc))
                    group, acc = key, create(v)
            if done:
                yield packed(done)
        if group is not None:
            yield packed([(*group, acc)])

    return (df.select(*dict.fromkeys([*keys, *order, value])).repartition(*keys).sortWithinPartitions(*keys, *order)
            .select(*keys, F.col(value).alias("_value")).mapInArrow(fold, schema))


def _fields(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"{n} {df.schema[n].dataType.simpleString()}" for n in names)


def aggregate_groups(df: DataFrame, key: str | list[str], value: str | list[str],
                     create: Callable[[], object], add: Callable[[object, object], object],
                     merge: Callable[[object, object], object],
                     result: Callable[[object], object], out_type: str) -> DataFrame:
    """A user-written mergeable aggregate (create, add, merge, result) per key.

    Each task folds its own rows into accumulators (map-side, in ``mapInPandas``),
    so only partial accumulators cross the shuffle; the partials are then merged
    per key (``applyInPandas``).  A key holding much of the input sends few
    partials per task, not all its rows.  A task passes its partials on whenever
    it holds ``MAX_OPEN_KEYS`` keys, which bounds its memory.  With several value
    columns, ``add`` gets a tuple.  Accumulators travel pickled.
    """
    import pickle

    keys = [key] if isinstance(key, str) else list(key)
    single = isinstance(value, str)
    values = [value] if single else list(value)

    def plain(column: pd.Series) -> list:
        return [None if pd.isna(v) else v for v in column.tolist()]

    def packed(accs: dict) -> pd.DataFrame:
        out = pd.DataFrame({k: [own[i] for own in accs] for i, k in enumerate(keys)})
        out["acc"] = [pickle.dumps(a) for a in accs.values()]
        return out

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            rows = plain(pdf[values[0]]) if single else zip(*[plain(pdf[v]) for v in values])
            for own, v in zip(zip(*[plain(pdf[k]) for k in keys]), rows):
                accs[own] = add(accs[own] if own in accs else create(), v)
            if len(accs) >= MAX_OPEN_KEYS:
                yield packed(accs)
                accs = {}
        if accs:
            yield packed(accs)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        total = None
        for blob in pdf["acc"]:
            acc = pickle.loads(blob)
            total = acc if total is None else merge(total, acc)
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] for k in keys}, "result": [result(total)]})

    staged = df.select(*keys, *values).mapInPandas(partials, f"{_fields(df, keys)}, acc binary")
    return staged.groupBy(*keys).applyInPandas(finish, f"{_fields(df, keys)}, result {out_type}")


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterator[tuple]],
                  out_schema: str) -> DataFrame:
    """A user function emitting any number of rows per input row (a table function).

    ``fn`` takes a row as a dict and yields output tuples; it runs over Arrow
    batches per task.
    """
    names = T.StructType.fromDDL(out_schema).fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, out_schema)
