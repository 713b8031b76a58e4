"""Streaming jobs over the gauge topic, each run to completion and read back.

Each job consumes the topic table as a replayable stream
(:mod:`tidewater.streaming.replay`), checkpoints under the session's shared
checkpoint folder, and returns what it wrote as a DataFrame.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import parsing
from tidewater.plans import gauge
from tidewater.session import scratch_path
from tidewater.sources import topic
from tidewater.sources.tables import read_table, table_path
from tidewater.operators.words import tokens
from tidewater.streaming.alarm_stream import AlarmStream
from tidewater.streaming.ingest import TopicIngest
from tidewater.streaming.lateness_stream import LatenessStream
from tidewater.streaming.keyed_state import (fold_keys, in_blocks, last_rows, median_of_three, running_count,
                                             running_sum)
from tidewater.streaming.replay import replay_stream, run_to_end, start

TOPIC_TABLE = "sensor_messages"
#: Rows of one micro-batch, about.  Every batch has a fixed cost, so it should have some work.
BATCH_ROWS = 5_000_000
#: Lines of one micro-batch, about, where each line becomes a row per word.
BATCH_LINES = 400_000
#: Readings of one micro-batch, about, for handlers with a timer per gauge.  A batch costs an output
#: row for every gauge in it; its readings pass through in small pieces.
TIMER_BATCH_ROWS = 25_000_000


def _cut_points(spark: SparkSession, base_dir: str, fractions, table: str = TOPIC_TABLE,
                column: str = "msg_seq") -> list[int]:
    bounds = (read_table(spark, base_dir, table)
              .agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first())
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    return sorted({int(lo + (hi - lo) * f) for f in fractions})


def resumable_alarm(spark: SparkSession, base_dir: str, duration_ms: int = 5000,
                    stops=(0.35, 0.7)) -> DataFrame:
    """The rising alarm as a stream that is stopped and restarted.

    The first run stops after part of the topic, each later run restarts from
    the previous run's checkpoint, and the last consumes the rest; then the
    end of input fires every open deadline.  Returns all alarms written: the
    same rows as one unbroken run.
    """
    root = scratch_path(spark, "resumable-alarm")
    job = AlarmStream(root, duration_ms=duration_ms, delay_ms=1)
    path = table_path(base_dir, TOPIC_TABLE)
    checkpoint = f"{root}/checkpoint"
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        stream = replay_stream(spark, path, topic.MESSAGE_SCHEMA, "msg_seq", stop_at=stop,
                               rows_per_batch=BATCH_ROWS, checkpoint=checkpoint)
        job.run(stream, checkpoint)
    job.flush(spark)
    return job.results(spark)


def topic_reading_stream(spark: SparkSession, base_dir: str, checkpoint: str, stop_at: int | None = None,
                         rows_per_batch: int = BATCH_ROWS):
    """Valid readings of the topic as a stream (each delivery parsed, not deduplicated)."""
    stream = replay_stream(spark, table_path(base_dir, TOPIC_TABLE), topic.MESSAGE_SCHEMA,
                           "msg_seq", stop_at=stop_at, rows_per_batch=rows_per_batch, checkpoint=checkpoint)
    return topic.valid_deliveries(stream).withColumn("event_time", parsing.event_time(F.col("ts")))


def stream_window_builtin_watermark(spark: SparkSession, base_dir: str,
                                    stops=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per-gauge 5 s event-time window counts with the engine's own watermark.

    ``withWatermark`` with a 3 s delay; append mode emits each window once
    the watermark passes its end, and rows behind the watermark are dropped
    by the engine.  Repeated deliveries are dropped within the watermark.
    Runs in several restarts over the topic; windows still open at the end
    are not emitted, as in any append-mode stream.
    """
    root = scratch_path(spark, "builtin-watermark")
    out, checkpoint = f"{root}/windows", f"{root}/checkpoint"
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        readings = (topic_reading_stream(spark, base_dir, checkpoint, stop)
                    .withWatermark("event_time", "3 seconds")
                    .dropDuplicatesWithinWatermark(topic.RECORD_KEY))
        counts = (readings.groupBy("id", F.window("event_time", "5 seconds").alias("w"))
                  .agg(F.count(F.lit(1)).alias("reading_count"),
                       F.sum(F.col("height").cast("bigint")).alias("height_sum"))
                  .select("id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "reading_count", "height_sum"))
        run_to_end(counts.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    schema = ("id string, window_start timestamp, window_end timestamp, "
              "reading_count bigint, height_sum bigint")
    return spark.read.schema(schema).parquet(out)


# ---- keyed handlers with processing-time timers ---------------------------------

PROCESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("record_time_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
    T.StructField("processing_time_ms", T.LongType()),
    T.StructField("timer_ms", T.LongType()),
])


def _timer_rows(gauges, kind: str, now: int, due, **more) -> pd.DataFrame:
    """One output row about a timer per gauge."""
    return pd.DataFrame({"id": gauges, "kind": kind, "seq": more.get("seq"), "record_time_ms": None,
                         "watermark_ms": more.get("watermark_ms"), "processing_time_ms": now, "timer_ms": due}
                        ).astype({name: "Int64" for name in ("seq", "record_time_ms", "watermark_ms")})


def _gauge_timers_class():
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class GaugeTimers(StatefulProcessor):
        """Timers per gauge, kept for a block of gauges.

        Gauges of a block that are due at the same moment share a timer of the engine.  A
        call and a timer for each gauge in each batch would take far longer than the readings.
        """

        def init(self, handle) -> None:
            self.handle = handle
            self.kept = handle.getValueState("pending", "gauges array<string>, due array<long>")

        def pending(self) -> pd.DataFrame:
            gauges, due = self.kept.get() if self.kept.exists() else ([], [])
            return pd.DataFrame({"id": pd.Series(list(gauges), dtype=object), "due": pd.Series(list(due), dtype="int64")})

        def keep(self, pending: pd.DataFrame) -> None:
            if len(pending):
                self.kept.update((pending["id"].tolist(), pending["due"].tolist()))
            else:
                self.kept.clear()

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            pending, due = self.pending(), expiredTimerInfo.getExpiryTimeInMs()
            self.keep(pending[pending["due"] != due])
            fired = pending.loc[pending["due"] == due, "id"].tolist()
            if fired:
                yield self.fired(fired, due, timerValues)

        def close(self) -> None:
            pass

    return GaugeTimers


def _keyed_reporter_class():
    class KeyedReporter(_gauge_timers_class()):
        """Reports key, record time and watermark per reading; a timer for "now" each time."""

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            wm = timerValues.getCurrentWatermarkInMs()
            gauges = set()
            for pdf in rows:
                gauges.update(pdf["id"].unique())
                yield pd.DataFrame({
                    "id": pdf["id"], "kind": "element", "seq": pdf["seq"].astype("int64"),
                    "record_time_ms": pdf["ts"].astype("int64") * 1000,
                    "watermark_ms": wm, "processing_time_ms": now,
                    "timer_ms": pd.Series([None] * len(pdf), index=pdf.index, dtype="Int64")})
            self.handle.registerTimer(now)
            self.keep(pd.concat([self.pending(), pd.DataFrame({"id": list(gauges), "due": now})], ignore_index=True))

        def fired(self, gauges: list, due: int, timerValues) -> pd.DataFrame:
            return _timer_rows(gauges, "timer", timerValues.getCurrentProcessingTimeInMs(), due,
                               watermark_ms=timerValues.getCurrentWatermarkInMs())

    return KeyedReporter


def _debounce_class(delay_ms: int):
    class QuietTimer(_gauge_timers_class()):
        """Per gauge: a timer ``delay_ms`` after each arrival; a newer arrival deletes it."""

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            arrived: Counter = Counter()
            for pdf in rows:
                arrived.update(pdf["id"])
            pending = self.pending()
            again = pending["id"].isin(list(arrived))
            deleted, waiting = pending[again], pending[~again]
            for old in set(deleted["due"]) - set(waiting["due"]):
                self.handle.deleteTimer(int(old))
            if len(deleted):
                yield _timer_rows(deleted["id"].tolist(), "deleted", now, deleted["due"].tolist())
            due = now + delay_ms
            self.handle.registerTimer(due)
            self.keep(pd.concat([waiting, pd.DataFrame({"id": list(arrived), "due": due})], ignore_index=True))
            yield _timer_rows(list(arrived), "registered", now, due, seq=list(arrived.values()))

        def fired(self, gauges: list, due: int, timerValues) -> pd.DataFrame:
            return _timer_rows(gauges, "fired", timerValues.getCurrentProcessingTimeInMs(), due)

    return QuietTimer


SILENCE_SCHEMA = "id string, last_ms long, due_ms long, watermark_ms long"


def _silence_class(limit_ms: int):
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class SilenceTimer(StatefulProcessor):
        """Per gauge: an event-time timer after its newest reading; a newer one deletes it."""

        def init(self, handle) -> None:
            self.handle = handle
            self.newest = handle.getValueState("newest", "last_ms long")

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            last = max(int(pdf["t_ms"].max()) for pdf in rows)
            if self.newest.exists():
                before = self.newest.get()[0]
                if before >= last:
                    return
                self.handle.deleteTimer(before + limit_ms)
            self.newest.update((last,))
            if last + limit_ms > timerValues.getCurrentWatermarkInMs():
                self.handle.registerTimer(last + limit_ms)
            else:  # already due: the gauge is silent at once
                yield self.warning(key, last, timerValues)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
            yield self.warning(key, expiredTimerInfo.getExpiryTimeInMs() - limit_ms, timerValues)

        def warning(self, key, last: int, timerValues) -> pd.DataFrame:
            return pd.DataFrame({"id": [key[0]], "last_ms": [last], "due_ms": [last + limit_ms],
                                 "watermark_ms": [timerValues.getCurrentWatermarkInMs()]})

        def close(self) -> None:
            pass

    return SilenceTimer


def silent_gauge_stream(spark: SparkSession, base_dir: str, limit_ms: int = 60_000, stops=(0.5,),
                        rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Gauges silent for a minute, by event-time timers of the engine.

    A gauge's newer reading deletes its timer; the engine's watermark (3 s behind the newest
    reading) fires the others, once per batch, and readings behind it are ignored.  Timers
    that no watermark reaches stay pending.  :func:`tidewater.plans.warnings.silent_gauge_alarm`
    gives the exact silences over complete input.
    """
    root = scratch_path(spark, "silence-timers")
    out, checkpoint = f"{root}/warnings", f"{root}/checkpoint"
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        readings = topic_reading_stream(spark, base_dir, checkpoint, stop, rows_per_batch)
        warned = (readings.where("event_time is not null").withWatermark("event_time", "3 seconds")
                  .select("id", "event_time", (F.col("ts") * 1000).alias("t_ms")).groupBy("id")
                  .transformWithStateInPandas(statefulProcessor=_silence_class(limit_ms)(), outputStructType=SILENCE_SCHEMA,
                                              outputMode="Append", timeMode="EventTime"))
        run_to_end(warned.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.schema(SILENCE_SCHEMA).parquet(out)


def _run_keyed(spark: SparkSession, base_dir: str, processor, name: str, delay_ms: int,
               stops) -> DataFrame:
    """Run a keyed handler over the topic, restarted at ``stops``, until no timer is pending.

    A run ends when no input is left; the last run also waits for a batch that
    started after every timer was due.
    """
    root = scratch_path(spark, name)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        readings = topic_reading_stream(spark, base_dir, checkpoint, stop, TIMER_BATCH_ROWS).select("id", "msg_seq", "ts")
        reported = in_blocks(readings.withColumnRenamed("msg_seq", "seq"), "id").transformWithStateInPandas(
            statefulProcessor=processor(), outputStructType=PROCESS_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
        query = start(reported.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
        _wait_until_quiet(query, delay_ms if stop is None else 0)
    return spark.read.schema(PROCESS_SCHEMA).parquet(out)


#: A restarted query may run a batch for its timers before it looks for input.
FIRST_BATCHES = 3


def _wait_until_quiet(query, delay_ms: int) -> None:
    """Stop a query after a batch without input that began ``delay_ms`` after the last busy one.

    A run's first batches count as busy, whether they had input or not.
    """
    busy, seen, batches = 0.0, -1, 0
    try:
        while query.isActive:
            for p in query.recentProgress:
                if p["batchId"] <= seen:
                    continue
                seen, batches = p["batchId"], batches + 1
                began = datetime.fromisoformat(p["timestamp"].replace("Z", "+00:00")).timestamp() * 1000
                if p["numInputRows"] or batches < FIRST_BATCHES:
                    busy = began
                elif began > busy + delay_ms:
                    return
            query.awaitTermination(0.1)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()


def keyed_process(spark: SparkSession, base_dir: str, stops=(0.5,)) -> DataFrame:
    """Per-reading handler reporting key, record time, watermark and processing time.

    Sets a processing-time timer for the current moment on every reading;
    fired timers add ``timer`` rows.  Output depends on wall-clock time.
    """
    return _run_keyed(spark, base_dir, _keyed_reporter_class(), "keyed-process", 0, stops)


def timer_processing_time(spark: SparkSession, base_dir: str,
                          delay_ms: int = 20_000, stops=(0.5,)) -> DataFrame:
    """Per-gauge wall-clock timers set on arrival and deleted by a newer arrival.

    Rows tell when a timer was ``registered``, ``deleted`` or ``fired``.
    """
    return _run_keyed(spark, base_dir, lambda: _debounce_class(delay_ms)(), "processing-timers",
                      delay_ms, stops)


# ---- stream forms of ingest and running state ---------------------------------

def sensor_ingest_stream(spark: SparkSession, base_dir: str,
                         stops=(0.3, 0.6)) -> DataFrame:
    """Topic readings ingested as a stream stopped and restarted twice.

    Equals the batch readings: each record once, at its first delivery.
    """
    root = scratch_path(spark, "topic-ingest")
    job = TopicIngest(root)
    path = table_path(base_dir, TOPIC_TABLE)
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        job.run(replay_stream(spark, path, topic.MESSAGE_SCHEMA, "msg_seq", stop_at=stop,
                              rows_per_batch=BATCH_ROWS, checkpoint=f"{root}/checkpoint"),
                f"{root}/checkpoint")
    return job.readings(spark)


TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def _run_keyed_fold(spark: SparkSession, path: str, schema, offset: str, stops: list[int], name: str,
                    fold, columns: list[str], rows_per_batch: int) -> DataFrame:
    """Write what ``fold`` makes of a replayed table, in runs that end at ``stops``, and read it back."""
    root = scratch_path(spark, name)
    out, checkpoint = f"{root}/rows", f"{root}/checkpoint"
    for stop in [*stops, None]:
        folded = fold(replay_stream(spark, path, schema, offset, stop_at=stop,
                                    rows_per_batch=rows_per_batch, checkpoint=checkpoint)).select(*columns)
        run_to_end(folded.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return spark.read.schema(folded.schema).parquet(out)


def running_word_count_stream(spark: SparkSession, base_dir: str, stops=(0.3, 0.6),
                              rows_per_batch: int = BATCH_LINES) -> DataFrame:
    """Running word count over text lines read as a stream, restarted twice.

    Each word's count is kept in the state store; equals the batch running word count.
    """
    def fold(lines: DataFrame) -> DataFrame:
        found = tokens(lines, keep=["line_id"]).withColumn("pos", F.col("pos").cast("int"))
        return fold_keys(found, "word", ["line_id", "pos"], "count long",
                         "line_id long, pos int, word string, count_so_far long", running_count("count_so_far"))

    return _run_keyed_fold(spark, table_path(base_dir, "text_lines"), TEXT_SCHEMA, "line_id",
                           _cut_points(spark, base_dir, stops, "text_lines", "line_id"), "running-words",
                           fold, ["line_id", "pos", "word", "count_so_far"], rows_per_batch)


def rolling_sum_stream(spark: SparkSession, base_dir: str, stops=(0.3, 0.6),
                       rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Rolling sum per key over keyed events read as a stream, restarted twice."""
    def fold(events: DataFrame) -> DataFrame:
        return fold_keys(events.select("seq", "key", "value"), "key", ["seq"], "total long",
                         "seq long, key string, value int, rolling_sum long", running_sum("value", "rolling_sum"))

    return _run_keyed_fold(spark, table_path(base_dir, "pair_events"), EVENT_SCHEMA, "seq",
                           _cut_points(spark, base_dir, stops, "pair_events", "seq"), "rolling-sum",
                           fold, ["seq", "key", "value", "rolling_sum"], rows_per_batch)


def window_count_sliding_stream(spark: SparkSession, base_dir: str, stops=(0.3, 0.6),
                                rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Fire on every second feed line of a key over its last three lines, read as a stream.

    The last lines of every key are kept in the state store; equals the batch count windows.
    """
    def fold(lines: DataFrame) -> DataFrame:
        feed = lines.where(F.col("source").startswith("feed://")).select("line", "line_id")
        fired = fold_keys(feed, "line", ["line_id"], "count long, held array<long>",
                          "line string, line_id long, fire_no long, held array<long>", last_rows("line_id", 3, 2))
        return fired.select("line", "fire_no", F.col("line_id").alias("last_line_id"),
                            F.size("held").cast("long").alias("line_count"))

    return _run_keyed_fold(spark, table_path(base_dir, "text_lines"), TEXT_SCHEMA, "line_id",
                           _cut_points(spark, base_dir, stops, "text_lines", "line_id"), "count-windows",
                           fold, ["line", "fire_no", "last_line_id", "line_count"], rows_per_batch)


READING_SCHEMA = "seq long, id string, ts long, height int"


def despike_levels(spark: SparkSession, base_dir: str, stops=(0.5,),
                   rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Each gauge reading with a level free of single false peaks, for alarms and charts.

    The level is the median of the reading and the gauge's two before it.  Ingested
    readings are read as a stream, and each gauge's last two heights are kept as state.
    """
    readings = scratch_path(spark, "ingested-readings")
    gauge.sensor_ingest(spark, base_dir).select("seq", "id", "ts", "height").write.parquet(readings)
    low, high = spark.read.parquet(readings).agg(F.min("seq"), F.max("seq")).first()
    cuts = [] if low is None else sorted({int(low + (high - low) * f) for f in stops})

    def fold(rows: DataFrame) -> DataFrame:
        return fold_keys(rows, "id", ["seq"], "older int, newer int", f"{READING_SCHEMA}, level int", median_of_three)

    return _run_keyed_fold(spark, readings, T.StructType.fromDDL(READING_SCHEMA), "seq", cuts, "despike",
                           fold, ["seq", "id", "ts", "height", "level"], rows_per_batch)


def _lateness_runs(spark: SparkSession, base_dir: str, stops) -> LatenessStream:
    root = scratch_path(spark, "lateness")
    job = LatenessStream(root)
    path = table_path(base_dir, TOPIC_TABLE)
    last = -1
    for stop in [*_cut_points(spark, base_dir, stops), None]:
        stream = replay_stream(spark, path, topic.MESSAGE_SCHEMA, "msg_seq", stop_at=stop,
                               rows_per_batch=BATCH_ROWS, checkpoint=f"{root}/checkpoint")
        last = max(last, job.run(stream, f"{root}/checkpoint"))
    job.flush(spark, last)
    return job


def allowed_lateness_stream(spark: SparkSession, base_dir: str,
                            stops=(0.3, 0.6)) -> DataFrame:
    """Window firings under allowed lateness, computed as a stream restarted twice."""
    return _lateness_runs(spark, base_dir, stops).firings(spark)


def late_side_output_stream(spark: SparkSession, base_dir: str,
                            stops=(0.3, 0.6)) -> DataFrame:
    """The lateData side output of the lateness stream."""
    return _lateness_runs(spark, base_dir, stops).late_data(spark)


def word_count_stream(spark: SparkSession, base_dir: str, stops=(0.3, 0.6)) -> DataFrame:
    """Word counts kept by Spark's own streaming aggregation, restarted twice.

    ``groupBy(word).count()`` in update mode keeps per-word counts in the
    state store; each batch's changed counts are written under its batch id,
    and a word's count is its latest update.  Equals the batch word count.
    """
    root = scratch_path(spark, "word-count-stream")
    updates = f"{root}/updates"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    path = table_path(base_dir, "text_lines")
    for stop in [*_cut_points(spark, base_dir, stops, "text_lines", "line_id"), None]:
        lines = replay_stream(spark, path, TEXT_SCHEMA, "line_id", stop_at=stop,
                              rows_per_batch=BATCH_ROWS, checkpoint=f"{root}/checkpoint")
        counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_updates), f"{root}/checkpoint")
    latest = (spark.read.option("basePath", updates).parquet(f"{updates}/batch=*")
              .groupBy("word").agg(F.max_by("count", "batch").alias("count")))
    return latest


def feed_window_counts_live(lines: DataFrame, duration: str = "3 seconds",
                            slide: str | None = None) -> DataFrame:
    """Counts of repeated feed lines per processing-time window on a live stream.

    Each line is stamped with the time its micro-batch runs
    (``current_timestamp()``) and counted per whole line and window by the
    engine's windowed aggregation; write it in update or complete mode.  For
    recorded arrival times use the batch jobs over ``arrived_at`` instead.
    """
    stamped = (lines.where(F.col("source").startswith("feed://"))
               .withColumn("arrival", F.current_timestamp()))
    window = F.window("arrival", duration, slide) if slide else F.window("arrival", duration)
    return (stamped.groupBy("line", window.alias("w"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("line", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "line_count"))
