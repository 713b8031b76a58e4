"""Text sources: bounded reads, file streams, and numbered lines of landing files."""

from __future__ import annotations

import os
import tempfile

from tidewater.sources import landing, text


def _write(folder, name, body: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(body)


def test_read_lines_and_line_stream(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Made-up word lines for the test.
    _write(folder, "a.txt", b"hello world\nhello\n")
    _write(folder, "b.txt", b"world\n")
    assert sorted(r.line for r in text.read_lines(spark, folder).collect()) == [
        "hello", "hello world", "world"]
    out = tempfile.mkdtemp(prefix="line-stream-")
    q = (text.line_stream(spark, folder, max_files_per_trigger=1).writeStream
         .format("parquet").option("path", os.path.join(out, "rows"))
         .option("checkpointLocation", os.path.join(out, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(os.path.join(out, "rows")).count() == 3


def test_landing_files_are_numbered_like_a_line_reader(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up gauge log files: a header, a Windows file, a comment, a trailing empty line.
    _write(folder, "site-1.log", b"id,ts,height\n600001,1775001600,5\n600001,1775001601,6\n")
    _write(folder, "site-2.log", b"600002,1775001600,7\r\n# note\r\n600002,1775001605,8\r\n")
    _write(folder, "site-3.log", b"600003,1775001600,1\n\n")
    lines = landing.read_landing_text(spark, folder, glob="*.log")
    numbered = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
    assert numbered == [
        ("site-1.log", 1, "id,ts,height"), ("site-1.log", 2, "600001,1775001600,5"),
        ("site-1.log", 3, "600001,1775001601,6"),
        ("site-2.log", 1, "600002,1775001600,7\r"), ("site-2.log", 2, "# note\r"),
        ("site-2.log", 3, "600002,1775001605,8\r"),
        ("site-3.log", 1, "600003,1775001600,1"), ("site-3.log", 2, "")]
    readings = sorted((r.id, r.ts, r.height) for r in landing.readings(lines).collect())
    assert readings == [("600001", 1775001600, 5), ("600001", 1775001601, 6),
                        ("600002", 1775001600, 7), ("600002", 1775001605, 8),
                        ("600003", 1775001600, 1)]
    reasons = sorted(r.reason for r in landing.quarantine(lines).collect())
    assert reasons == ["bad_ts", "too_few_fields", "too_few_fields"]
