"""Episodes of a gauge: stretches in its readings that start at one and end at a later one.

Starts and ends are found first, each from its own reading and what the gauge carried
into it.  They alternate, so an end belongs to the start before it, and only a gauge's
last start can be open.  Every step is an ordered scan over ranges of ``seq`` or a
grouped maximum, so that a busy gauge is spread over many tasks and the result does not
depend on how the input is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import BUCKET, OrderBuckets, Running, default_bucket_count, keyed_running, shared_running_max
from tidewater.operators.reaching import first_reaching
from tidewater.session import stage


def paired(edges: DataFrame, buckets: OrderBuckets) -> DataFrame:
    """One row per start in ``edges`` (id, seq, ``start``), with the end that follows it.

    ``start`` is a struct on rows that start an episode and null on rows that end one.
    Returns id, start and ``end_seq`` (null while the episode is open), plus the other
    columns of the end's row.
    """
    rest = [c for c in edges.columns if c not in ("id", "seq", "start")]
    before = keyed_running(edges, ["id"], ["seq"], [Running("begun", "prev", "start")], buckets).drop(BUCKET)
    closed = before.where("start is null and begun is not null").select(
        "id", F.col("begun").alias("start"), F.col("seq").alias("end_seq"), *rest)
    last = edges.groupBy("id").agg(F.max_by("start", "seq").alias("start")).where("start is not null")
    return closed.unionByName(last, allowMissingColumns=True)


def high_levels(readings: DataFrame, above: int = 5, hold_s: int = 5) -> DataFrame:
    """Episodes of a gauge above a level, each with a timer that a reading back down deletes.

    ``readings`` needs seq, id, height and ``arrived_at``.  The first high reading sets the
    timer to ``hold_s`` seconds after its arrival; later high ones change nothing.  Returns
    id, start_seq, due_at, end_seq (the reading back down, null if there is none) and
    outcome: ``deleted`` if that reading arrived before the timer was due, else ``fired``.
    """
    buckets = OrderBuckets.from_data(readings, "seq", default_bucket_count(readings))
    known = keyed_running(readings, ["id"], ["seq"], [Running("before", "prev", "height")], buckets).drop(BUCKET)
    high, was_high = F.col("height") > above, F.coalesce(F.col("before") > above, F.lit(False))
    due = F.col("arrived_at") + F.expr(f"interval {int(hold_s)} seconds")
    start = F.when(high, F.struct(F.col("seq").alias("start_seq"), due.alias("due_at")))
    edges = stage(known.where(high != was_high).select("id", "seq", start.alias("start"), "arrived_at"))
    outcome = F.when(F.col("arrived_at") < F.col("start.due_at"), "deleted").otherwise("fired")
    return paired(edges, buckets).select("id", "start.start_seq", "start.due_at", "end_seq", outcome.alias("outcome"))


def silences(readings: DataFrame, limit_s: int = 60, buckets: OrderBuckets | None = None) -> DataFrame:
    """Stretches in which a gauge's newest event time trails that of all gauges by over ``limit_s``.

    ``readings`` needs seq, id and ts (epoch seconds); ``buckets`` are ranges of its seq.
    Returns id, silent_seq (the reading, of any gauge, after which the silence begins), last_ts
    (the gauge's newest time then) and back_seq (the gauge's reading that ends it, null if none does).

    One ordered scan tells at each reading whether its gauge was silent before and is after.
    Only readings that end or continue a silence, or start one at once, go on from there.
    """
    buckets = buckets or OrderBuckets.from_data(readings, "seq", default_bucket_count(readings))
    placed = buckets.assign(readings.select("id", "seq", "ts"), "seq")
    known = keyed_running(placed, ["id"], ["seq"], [Running("last", "max_before", "ts")])
    met = shared_running_max(known, ["seq"], "ts", "newest", prior_source=placed)

    def trails(last: Column) -> Column:
        return F.coalesce(F.col("newest") > F.try_add(last, F.lit(limit_s).cast("bigint")), F.lit(False))

    marked = met.select("id", "seq", F.lit(False).alias("at_end"), "ts", "last", trails(F.col("last")).alias("was_silent"),
                        trails(F.greatest("last", "ts")).alias("is_silent")).where("was_silent or is_silent")
    # The end of input shows which gauges fell silent after their last reading.
    ends = readings.groupBy("id").agg(F.max("seq").alias("seq"), F.max("ts").alias("last")) \
        .crossJoin(F.broadcast(readings.agg(F.max("ts").alias("newest")))).where(trails(F.col("last"))) \
        .select("id", "seq", F.lit(True).alias("at_end"), "last", F.lit(True).alias("was_silent"), F.lit(True).alias("is_silent"))
    # After a reading that leaves its gauge silent, the gauge's next one is marked too.
    turns = stage(keyed_running(stage(marked.unionByName(ends, allowMissingColumns=True)), ["id"], ["seq", "at_end"],
                                [Running("still", "prev", "is_silent")], buckets).drop(BUCKET))
    between = turns.where("was_silent and not coalesce(still, false)").select(
        "id", "last", F.try_add("last", F.lit(limit_s + 1).cast("bigint")).alias("level"))
    begun = first_reaching(between, "level", readings, "ts", "seq", "silent_seq").select("id", "silent_seq", F.col("last").alias("last_ts"))
    at_once = turns.where("is_silent and not was_silent").select("id", F.col("seq").alias("silent_seq"), F.col("ts").alias("last_ts"))
    edges = stage(begun.unionByName(at_once).select("id", F.col("silent_seq").alias("seq"), F.struct("silent_seq", "last_ts").alias("start"))
                  .unionByName(turns.where("was_silent and not is_silent").select("id", "seq"), allowMissingColumns=True))
    return paired(edges, buckets).select("id", "start.silent_seq", "start.last_ts", F.col("end_seq").alias("back_seq"))
