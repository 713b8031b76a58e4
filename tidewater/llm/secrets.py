"""Find credentials in texts and tell them from harmless strings with a random forest.

Candidates are long runs of characters that keys and tokens consist of, and all values
that are quoted or assigned after a word such as "password".  The forest
sees a candidate's length, its character transitions, how much of it dictionary words
cover, words in its document's path, and the words before it.  It learns from labelled
findings.  Where there are none, clear cases label themselves: strings in the format
of a known provider or right after a word such as "token" are credentials, plain
letters and strings after a word such as "commit" are not.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stage
from tidewater.sources.tables import read_table

#: Characters of a candidate, and its least length.
CANDIDATE = r"[A-Za-z0-9_+/.\-]{16,}={0,2}"
#: Formats that providers publish for their keys.
PROVIDER = (r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|glpat-[\w-]{20,}|xox[abprs]-[\w-]{10,}|"
            r"sk_live_\w{16,}|rk_live_\w{16,}|AIza[\w-]{35}|npm_\w{36}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)$")
SECRET_WORDS = r"(token|secret|passw(or)?d|passwd|pwd|api_?-?key|apikey|access_?-?key|private_?-?key|credential|auth|bearer)"
#: What stands between such a word and its value, up to the value's first character.
ASSIGNMENT = rf"""(?i)({SECRET_WORDS}["'`\])]*+\s*+(?:(?::=|=>|=|:)\s*+|(?=["'`])))(?=\S)"""
#: A value in quotes, and one without.
QUOTED = r"""^("{3}|'{3}|["'`])(.*?)(?<!\\)\1"""
BARE = r"""^["'`]?(\S*[^\s.,;:)\]}>"'`])"""
#: Put before each such value to split a text there.
MARK = "\0\1"
HARMLESS_WORDS = r"(sha\d*|md5|commit|checksum|digest|hash|uuid|guid|etag|revision|version|example|dummy|sample|href|src|url|https?)"
HARMLESS_PATHS = r"(test|example|sample|fixture|mock|spec|demo|docs?/)"
#: A dictionary word occurs at least this often in all texts.
DICTIONARY_COUNT = 5
#: Labelled findings of each kind that the forest learns from, at most.
LABELLED_FINDINGS = 5_000
FEATURES = ["length", "digits", "capitals", "switches", "variety", "marks", "hexadecimal", "coverage", "secret_near",
            "harmless_near", "harmless_path"]
#: Tables up to this many rows are sent to all tasks; larger ones are joined by shuffle.
BROADCAST_ROWS = 50_000
REDACTED = "[REDACTED]"


def candidates(docs: DataFrame, path: Column) -> DataFrame:
    """``text_key``, ``doc_id``, ``word`` (place), ``value``, ``near`` and ``path`` of every candidate."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(F.xxhash64(text).alias("text_key"), F.col("doc_id").cast("long"), path.cast("string").alias("path"),
                        F.split(text, r"\s+").alias("words"))
    long = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.length(F.get("words", i)) >= 16)
    at = F.col("word")
    found = words.withColumn("word", F.explode(long)).select(
        "text_key", "doc_id", "path", "word", F.get("words", at).alias("own"),
        F.lower(F.concat_ws(" ", F.get("words", at - 3), F.get("words", at - 2), F.get("words", at - 1))).alias("before"))
    found = found.withColumn("value", F.explode(F.regexp_extract_all("own", F.lit(CANDIDATE), F.lit(0))))
    inside = F.lower(F.expr("substring_index(own, value, 1)"))
    return found.select("text_key", "doc_id", "word", "value", F.concat_ws(" ", "before", inside).alias("near"), "path") \
        .union(assigned_values(docs, path))


def assigned_values(docs: DataFrame, path: Column) -> DataFrame:
    """Values after a word such as "password" that are no long run, with the columns of ``candidates``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts, rest = F.col("parts"), F.size("parts") - 1
    # A value's place is the number of gaps between words before it.
    places = F.aggregate(F.slice(parts, 1, rest), F.array(F.lit(0)).cast("array<int>"), lambda found, part: F.concat(
        found, F.array(F.element_at(found, -1) + F.size(F.split(part, r"\s+")) - 1)))
    found = docs.select(F.xxhash64(text).alias("text_key"), F.col("doc_id").cast("long"), path.cast("string").alias("path"),
                        F.split(F.regexp_replace(text, ASSIGNMENT, "$1" + MARK), MARK).alias("parts")).where(rest > 0)
    found = found.select("text_key", "doc_id", "path", F.explode(F.arrays_zip(
        F.slice(places, 2, rest).alias("word"), F.slice(parts, 2, rest).alias("own"),
        F.transform(F.slice(parts, 1, rest), lambda part: F.lower(F.right(part, F.lit(60)))).alias("near"))).alias("at"))
    own = F.col("at.own")
    value = F.when(own.rlike(QUOTED), F.regexp_extract(own, QUOTED, 2)).otherwise(F.regexp_extract(own, BARE, 1))
    return found.select("text_key", "doc_id", "at.word", value.alias("value"), "at.near", "path") \
        .where((F.trim("value") != "") & ~F.col("value").rlike(f"^{CANDIDATE}$"))


def coverage(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The share of every candidate ``value`` that words common in all texts cover."""
    word = F.explode(F.split(F.lower(F.col("text").cast("string")), r"[^a-z]+")).alias("word")
    common = (docs.select(word).where("length(word) >= 4").groupBy("word").agg(F.count("*").alias("n"))
              .where(F.col("n") >= DICTIONARY_COUNT).select("word"))
    runs = found.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    return runs.join(common, "word").groupBy("value").agg(
        (F.sum(F.length("word")) / F.length("value")).alias("coverage"))


def with_features(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Candidates with the forest's features."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    flag = lambda column, pattern: F.coalesce(F.lower(column).rlike(pattern), F.lit(False)).cast("double")
    return found.join(coverage(found, docs), "value", "left").withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "switches": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size, "marks": share("[^A-Za-z0-9]"),
        "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "coverage": F.coalesce("coverage", F.lit(0.0)), "secret_near": flag(F.col("near"), SECRET_WORDS + r"\W*$"),
        "harmless_near": flag(F.col("near"), HARMLESS_WORDS + r"\W*$"), "harmless_path": flag(F.col("path"), HARMLESS_PATHS)})


def presumed_label() -> Column:
    """1 for clear credentials, 0 for clearly harmless strings, null between."""
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("variety") * F.col("length") >= 8)
    return (F.when(F.col("value").rlike(PROVIDER), 1.0)
            .when((F.col("harmless_near") > 0) | (F.col("digits") == 0) | (F.col("coverage") > 0.5), 0.0)
            .when((F.col("secret_near") > 0) & mixed, 1.0))


def find_secrets(docs: DataFrame, path: str, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in ``docs`` (``doc_id``, ``text`` and the column named by ``path``).

    ``labelled`` has findings as ``value``, ``near`` (text before it), ``path`` and
    ``label`` (1 for credentials).  Returns ``text_key`` (hash of the text), ``doc_id``,
    ``word`` (the place among the text's words), ``value`` and ``score``, for scores of
    at least a half.  Null texts hold nothing; repeated rows are reported each.
    """
    found = stage(with_features(candidates(docs, F.col(path)), docs))
    known = found.withColumn("label", presumed_label()) if labelled is None else with_features(labelled, docs)
    label = F.col("label").cast("double")
    known = known.select(*FEATURES, label.alias("label"), F.xxhash64("value", "near").alias("order")).where("label is not null")
    lessons = stage(known.where("label = 1").orderBy("order").limit(LABELLED_FINDINGS)
                    .union(known.where("label = 0").orderBy("order").limit(LABELLED_FINDINGS)))
    if lessons.select("label").distinct().count() < 2:
        # With one kind of finding there is nothing to tell apart.
        scored = found.withColumn("score", F.coalesce(presumed_label(), F.lit(0.0)))
    else:
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=11, cacheNodeIds=False).fit(vector.transform(lessons))
        scored = forest.transform(vector.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("text_key", "doc_id", "word", "value", "score")


def replaced(text: Column, value: Column) -> Column:
    """``text`` without ``value``; a short one stays where it is a part of a longer word."""
    literal = F.regexp_replace(value, r"\p{Punct}", r"\\$0")
    alone = F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])"))
    return F.when(F.length(value) >= 16, F.replace(text, value, F.lit(REDACTED))).otherwise(
        F.regexp_replace(text, alone, F.lit(REDACTED)))


def redact(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced; ``n_chars``, if there, counts the new text.

    All rows and columns stay; rows without a credential are unchanged.
    """
    key = "redaction_text_key"
    values = stage(find_secrets(docs, path).groupBy(F.col("text_key").alias(key))
                   .agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), asc=False)
                        .getField("value").alias("redaction_values")))
    if values.count() <= BROADCAST_ROWS:
        values = F.broadcast(values)
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))).join(values, key, "left")
    clean = F.when(F.col("redaction_values").isNull(), F.col("text")).otherwise(
        F.aggregate("redaction_values", F.col("text").cast("string"), replaced))
    out = keyed.withColumn("text", clean)
    if "n_chars" in docs.columns:
        changed = F.col("redaction_values").isNotNull()
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in the whole ``documents`` table, by digest rather than in clear text."""
    found = find_secrets(read_table(spark, base_dir, "documents"), "source")
    return found.select("doc_id", "word", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")
