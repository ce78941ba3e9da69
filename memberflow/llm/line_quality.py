"""Quality rules for texts: counts within each text, and lines that a host repeats.

A line that many documents of one host share is boilerplate (menus, notices, footers).
Lines are normalised and hashed, their documents are counted per host, and the words of
lines above the limit are taken off each document. A document that loses most of its
words is rejected, and so are very short and very repetitive ones.

All steps are column functions and SQL aggregates, so they run inside the JVM.

Defined results: a null or empty text has no words and is rejected as too short; rows
without a host count as one host; repeated rows are judged alike and count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
LIMIT = 30
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the word, symbol and repetition counts of each text.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a
    word that equal an earlier one) and n_repeat_words (words in runs of three that occur
    twice or more in the text).
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    df = docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                         .otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+")))
    df = df.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).withColumn("_runs", F.expr("""sort_array(transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (word, i) ->
        struct(xxhash64(word, get(_hashes, i + 1), get(_hashes, i + 2)) AS run, i AS at)))"""))
    # Most texts have no run twice; the others are searched for their neighbours in hash order.
    df = df.withColumn("_repeated", F.expr("""CASE WHEN size(array_distinct(_runs.run)) = size(_runs)
        THEN slice(_runs, 1, 0) ELSE filter(_runs, (x, i) ->
        x.run <=> get(_runs, i - 1).run OR x.run <=> get(_runs, i + 1).run) END"""))
    repeated = F.expr("size(array_distinct(flatten(transform(_repeated, x -> array(x.at, x.at + 1, x.at + 2)))))")
    return df.withColumn("n_repeat_words", repeated.cast("long")).drop("_words", "_lines", "_hashes", "_runs", "_repeated")


def _bare(line: Column) -> Column:
    """A line in lower case, without blanks and punctuation around it."""
    return F.btrim(F.lower(line), F.lit(BLANKS + ".,;:!?*#-_|\"'()[]"))


def host_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """The lines of each document: host, doc_id, digest of the text, line hash, words in it.

    Lines count as equal if they differ in case, or in blanks and punctuation around them.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), _bare), lambda x: x != "")
    hashed = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.regexp_count(x, F.lit(r"[^ \t\n\x0B\f\r]+")).alias("words")))
    return (docs.select(F.coalesce(host, F.lit("")).alias("host"), "doc_id", F.xxhash64("text").alias("digest"),
                        F.posexplode(hashed).alias("at", "found"))
            .select("host", "doc_id", "digest", "at", "found.line", "found.words").distinct()
            .groupBy("host", "line", "doc_id", "digest").agg(F.sum("words").alias("words")))


def repeated_lines(docs: DataFrame, host: str = "source", limit: int = LIMIT) -> DataFrame:
    """The lines of each document that over ``limit`` documents of its host share.

    Columns: host, doc_id, digest of the text, repeated (hashes of these lines) and
    boilerplate_words (the words in them).
    """
    lines = stored(host_lines(docs, host), "host-lines")
    common = lines.groupBy("host", "line").count().filter(F.col("count") > limit).select("host", "line")
    return (lines.join(common, ["host", "line"]).groupBy("host", "doc_id", "digest")
            .agg(F.collect_set("line").alias("repeated"), F.sum("words").alias("boilerplate_words")))


def without_repeated_lines(docs: DataFrame, host: str = "source", limit: int = LIMIT) -> DataFrame:
    """``docs`` with texts that lack the lines that over ``limit`` documents of a host share."""
    found = repeated_lines(docs, host, limit).select(
        F.col("host").alias("_host"), F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("repeated").alias("_repeated"))
    on = (F.coalesce(docs[host], F.lit("")) == F.col("_host")) & docs.doc_id.eqNullSafe(F.col("_id")) & (
        F.xxhash64(docs.text) == F.col("_digest"))
    own = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_repeated", F.xxhash64(_bare(x))))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(own, "\n"))
    return docs.join(found, on, "left").withColumn("text", text).select(docs.columns)


def quality_verdicts(docs: DataFrame, host: str = "source", limit: int = LIMIT) -> DataFrame:
    """The measures of each document, boilerplate_words, base_failed and kept.

    ``base_failed``: fewer than 50 words, or over half of them in repeated runs. ``kept``:
    neither that nor depleted, which is to lose over half of the words as boilerplate.
    """
    measured = text_measures(docs.select("doc_id", "text")).withColumn("digest", F.xxhash64("text")).drop("text")
    lost = repeated_lines(docs, host, limit).groupBy("doc_id", "digest").agg(F.sum("boilerplate_words").alias("boilerplate_words"))
    on = measured.doc_id.eqNullSafe(lost.doc_id) & (measured.digest == lost.digest)
    judged = measured.join(lost, on, "left").select(
        measured["*"], F.coalesce("boilerplate_words", F.lit(0)).cast("long").alias("boilerplate_words")).drop("digest")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (2 * F.col("boilerplate_words") <= F.col("n_words")))
