"""Quality rules for texts: repetition within a text, and lines that a site repeats everywhere.

Menus, notices and licence lines stand in many documents of one host.  Lines are
compared in a normal form, by hash, and the documents that hold each are counted per
host.  A line in more documents than the limit is removed from all but the first, and
a document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Texts with fewer words fail.
MIN_WORDS = 50
#: Texts fail when more than this share of their words is in three-word runs that occur again.
MAX_REPEATED = 0.5
#: A line is frequent in more than this share of its host's documents, and in more than ``MIN_DOCUMENTS``.
LINE_SHARE = 0.002
MIN_DOCUMENTS = 10
#: Documents are rejected when frequent lines held more than this share of their words.
MAX_REMOVED = 0.5
#: Tasks among which the documents with one line are dealt.
SPREAD = 64

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside runs of three that occur twice or more in an array of words."""
    runs = lambda w: F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at"))))
    again = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["run"] == x["run"]) | (F.get(s, i + 1)["run"] == x["run"]))
    places = lambda s: F.flatten(F.transform(again(s), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.size(F.array_distinct(let(let(words, runs), places)))


def normal_line(line: Column) -> Column:
    """A line in lower case, with every number as 0 and single spaces."""
    return F.btrim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[ \t-\r]+", " "))


def text_facts(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: its counts, and its distinct lines with their words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    host_name = F.coalesce(F.col(host).cast("string"), F.lit(""))
    bare = F.btrim("text", F.lit(BLANKS))
    read = docs.select("doc_id", host_name.alias("host"), text.alias("text")).select(
        "*", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+")).alias("words"))
    without = lambda chars: F.length(F.translate("text", chars, ""))
    duplicates = let(F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
                     lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    lines = F.filter(F.array_distinct(F.transform(F.split("text", "\n"), normal_line)), lambda x: x != "")
    long = lambda name, value: value.cast("long").alias(name)
    return read.select(
        "doc_id", "host", F.xxhash64("doc_id", "host", "text").alias("content"),
        long("n_words", F.size("words")), long("word_chars", without(BLANKS)), long("n_symbols", F.length("text") - without(SYMBOLS)),
        long("n_dup_lines", duplicates), long("n_repeat_words", repeated_words(F.col("words"))),
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words"))).alias("lines"))


def frequent_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Lines in more documents of a host than the limit, with their first document.

    ``lines`` has one row per document and line, ``hosts`` the number of ``documents``
    of every host.
    """
    found = lines.groupBy("host", "line").agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"))
    return found.where(F.col("holders") > MIN_DOCUMENTS).join(hosts, "host") \
        .where(F.col("holders") > LINE_SHARE * F.col("documents")).select("host", "line", "first")


def judge(docs: DataFrame, host: str) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and the column named by ``host``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in runs of
    three that occur again), ``base_failed`` (too short or too repetitive), ``removed``
    (hashes of the lines that it loses), ``removed_words``, ``kept`` and ``content``, a
    hash that ties the verdict to the row.

    A frequent line stays in the document with the smallest id, so that one of many
    copies is kept.  A null text counts as empty and fails; rows without a host share
    one; every repeated row counts as a document; other columns are ignored.
    """
    facts = stage(text_facts(docs, host).withColumn("row", F.monotonically_increasing_id()))
    lines = facts.select("row", "doc_id", "host", F.inline("lines"))
    hosts = facts.groupBy("host").agg(F.count("*").alias("documents"))
    # The few frequent lines go to every part, so that the holders of one are dealt among many tasks.
    frequent = frequent_lines(lines, hosts).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    lost = lines.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int")) \
        .join(frequent, ["host", "line", "part"]).where(~F.col("doc_id").eqNullSafe(F.col("first"))) \
        .groupBy("row").agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    removed_words = F.coalesce("removed_words", F.lit(0).cast("long"))
    return facts.withColumn("total", total).join(lost, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        F.coalesce("removed", F.array().cast("array<long>")).alias("removed"), removed_words.alias("removed_words"),
        (~base_failed & (removed_words <= MAX_REMOVED * F.col("total"))).alias("kept"), "content")


def clean(docs: DataFrame, host: str) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, without their frequent lines.

    All columns stay as they are, whatever their names, but for ``text``.
    """
    verdicts = judge(docs, host).where("kept").select("content", "removed").dropDuplicates(["content"])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.xxhash64("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")), text)
    rows = docs.select(content.alias("content"), F.struct("*").alias("doc")).join(verdicts, "content")
    left = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("removed", F.xxhash64(normal_line(x))))
    return rows.select(F.col("doc").withField("text", F.array_join(left, "\n")).alias("doc")).select("doc.*")


def document_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document, with its ``source`` as the host."""
    return judge(read_table(spark, base_dir, "documents"), "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
