"""Writers for the external outputs: message queue, key-value hash, search index,
relational table, text folder, and user-written sinks.

Each writer takes the DataFrame of exactly the rows to write and is safe to
retry: rows carry deterministic identities (record ids, document ids, hash
fields, table keys), and a replayed batch overwrites instead of adding.
Clients are opened once per task in ``foreachPartition`` and closed when the
task ends.  Client libraries are imported lazily, only by the writer that
needs them.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# ---- message queue ---------------------------------------------------------

def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Write ``value`` (text) as keyless messages to ``topic``.

    A ``seq`` column, if present, travels as a message header so consumers can
    drop a replayed batch's repeats.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if "seq" in messages.columns:
        cols.append(F.array(F.struct(F.lit("seq").alias("key"),
                                     F.col("seq").cast("string").cast("binary").alias("value")))
                    .alias("headers"))
    writer = (messages.select(*cols).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


# ---- per-partition clients ---------------------------------------------------

class HashClient(Protocol):
    """What a key-value client needs: set fields of a hash, and close."""
    def hset(self, name: str, mapping: dict[str, str]) -> object: ...
    def close(self) -> None: ...


class IndexClient(Protocol):
    """What a search client needs: index a batch of (id, source) documents, and close."""
    def bulk_index(self, index: str, doc_type: str, docs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


def _batched(rows: Iterable, size: int):
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_hash(entries: DataFrame, client_factory: Callable[[], HashClient],
               batch_size: int = 500) -> None:
    """HSET each (hash_name, field, value) row; one client per task.

    ``entries`` must hold one row per (hash_name, field) -- the last write
    already chosen -- so the result does not depend on task order or retries.
    """
    def run(rows):
        client = client_factory()
        try:
            for batch in _batched(rows, batch_size):
                by_hash: dict[str, dict[str, str]] = {}
                for r in batch:
                    by_hash.setdefault(r["hash_name"], {})[r["field"]] = r["value"]
                for name, mapping in by_hash.items():
                    client.hset(name, mapping=mapping)
        finally:
            client.close()

    entries.select("hash_name", "field", "value").foreachPartition(run)


def redis_client_factory(host: str = "localhost", port: int = 6379) -> Callable[[], HashClient]:
    """A factory opening one Redis client per task (the client library is imported lazily)."""
    def make():
        import redis

        return redis.Redis(host=host, port=port)
    return make


def write_index(docs: DataFrame, client_factory: Callable[[], IndexClient],
                batch_size: int = 500) -> None:
    """Bulk-index (index_name, doc_type, doc_id, source) rows; ids make retries overwrite."""
    def run(rows):
        client = client_factory()
        try:
            for batch in _batched(rows, batch_size):
                groups: dict[tuple[str, str], list[tuple[str, str]]] = {}
                for r in batch:
                    groups.setdefault((r["index_name"], r["doc_type"]), []).append(
                        (r["doc_id"], r["source"]))
                for (index, doc_type), items in groups.items():
                    client.bulk_index(index, doc_type, items)
        finally:
            client.close()

    docs.select("index_name", "doc_type", "doc_id", "source").foreachPartition(run)


# ---- relational table ----------------------------------------------------------

def write_table_once(rows: DataFrame, url: str, table: str, key: str,
                     properties: dict[str, str] | None = None,
                     batch_size: int = 1000) -> None:
    """Insert rows over JDBC so that a retried write adds nothing.

    Rows go to a staging table in batches (``batchsize``); then one statement
    on the database copies one staged row per ``key`` that is not yet in the
    target, and the staging table is dropped.  A retried task may stage its rows
    again; they still reach the target once, as they do when the whole write is
    run again.  Each run has a staging table of its own.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    rows.write.mode("overwrite").jdbc(url, staging, properties=props)
    # Spark quotes column names when it creates the staging table; quote them
    # the same way (per database dialect) when reading it back.
    dialect = rows.sparkSession.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    staged = {c: dialect.quoteIdentifier(c) for c in rows.columns}
    cols = ", ".join(rows.columns)
    picked = ", ".join(f"s.{staged[c]}" for c in rows.columns)
    statements = [
        f"INSERT INTO {table} ({cols}) SELECT DISTINCT {picked} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{staged[key]})",
        f"DROP TABLE {staging}",
    ]
    run_statements(rows.sparkSession, url, statements, props)


def run_statements(spark, url: str, statements: list[str],
                   properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on the database from the driver, in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
        stmt.close()
    finally:
        conn.close()


# ---- text folder -----------------------------------------------------------------

def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into ``path`` (replaced as a whole)."""
    lines.select(column).write.mode("overwrite").text(path)


# ---- user-written sink ---------------------------------------------------------------

class RowSink(Protocol):
    """A user sink: open per task and epoch, process each row, close (with the error, if any)."""
    def open(self, partition_id: int, epoch_id: int) -> bool: ...
    def process(self, row) -> None: ...
    def close(self, error: Exception | None) -> None: ...


def write_with(rows: DataFrame, sink_factory: Callable[[], RowSink], epoch_id: int = 0) -> None:
    """Run a user sink per task: open a resource, write each row, close it.

    The same object works as a streaming ``foreach`` writer.
    """
    def run(it):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        sink = sink_factory()
        error = None
        try:
            if sink.open(pid, epoch_id):
                for row in it:
                    sink.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    rows.foreachPartition(run)
