"""A key-value store and search index kept as JSON lines in a shared folder.

It takes the writes that the hash and index writers send to a service, for runs
without one: previews, local runs and tests.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class JsonLinesClient:
    """One task's client; every write is a line in a file of its own."""

    def __init__(self, folder: str) -> None:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        self.stream = filesystem.open_output_stream(f"{base}/{uuid.uuid4().hex}.json")

    def _write(self, **row: str) -> None:
        self.stream.write((json.dumps(row) + "\n").encode())

    def hset(self, name: str, mapping: dict[str, str]) -> None:
        for field, value in mapping.items():
            self._write(hash_name=name, field=field, value=value)

    def bulk_index(self, index: str, doc_type: str, docs: list[tuple[str, str]]) -> None:
        for doc_id, source in docs:
            self._write(index_name=index, doc_type=doc_type, doc_id=doc_id, source=source)

    def close(self) -> None:
        self.stream.close()


def read_written(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """What the store holds: a repeated write of the same row counts once."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).json(folder).distinct()
