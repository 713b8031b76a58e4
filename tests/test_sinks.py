"""Writers are idempotent: a retried write leaves the same final content."""

from __future__ import annotations

import glob
import json
import os
import sys
import tempfile

from pyspark import cloudpickle

from tidewater.plans import outputs
from tidewater.sinks import writers
from tidewater.sinks.json_lines import JsonLinesClient, read_written
from tidewater.sources import topic
from tidewater.sources.tables import read_table


# The test clients below run inside Python workers, which cannot import this
# test module, so its classes travel with the pickled functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileHashClient:
    """Test double for a key-value store: each HSET appends a JSON line to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")
        self.f = open(self.path, "a")

    def hset(self, name, mapping):
        for k, v in mapping.items():
            self.f.write(json.dumps([name, k, v]) + "\n")

    def close(self):
        self.f.close()


def _readings(spark, base):
    return topic.readings(read_table(spark, base, "sensor_messages"))


def test_hash_sink_keeps_last_write_per_field(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="hash-")
    entries = outputs.latest_hash_entries(_readings(spark, odd_dir))
    for _ in range(2):  # the second write stands for a retry
        writers.write_hash(entries, lambda: FileHashClient(folder))
    final = {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        for line in open(path):
            name, field, value = json.loads(line)
            final[(name, field)] = value
    expected = {("sensor", r.field): r.value for r in entries.collect()}
    assert final == expected


def test_index_documents_have_stable_ids_and_escaped_json(spark, odd_dir):
    docs = outputs.index_documents(_readings(spark, odd_dir))
    rows = docs.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    for r in rows:
        body = json.loads(r.source)
        assert list(body) == ["data"] and body["data"].startswith("WaterSensor(")
    folder = tempfile.mkdtemp(prefix="index-")
    for _ in range(2):  # the second write stands for a retry
        writers.write_index(docs, lambda: JsonLinesClient(folder))
    written = read_written(spark, folder, docs.columns)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows))


def test_text_lines_written_once(spark, small_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="lines-"), "out")
    lines = outputs.labelled_lines(_readings(spark, small_dir))
    writers.write_lines(lines, folder)
    writers.write_lines(lines, folder)
    assert spark.read.text(folder).count() == lines.count()
