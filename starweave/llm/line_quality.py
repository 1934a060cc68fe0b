"""Quality rules from how often lines recur across a host's documents.

Menus, cookie notices and footers are lines that many documents of one host
share. Lines are hashed in a normalised form, their distinct documents are
counted per host, lines above the limits are removed, and documents left with
too little of their text are rejected. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.linking import saved
from starweave.session import read_table

#: What parts words: blank, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A line is boilerplate if at least so many documents of its host have it...
MIN_DOCUMENTS = 10
#: ...and they are at least this share of the host's documents.
MIN_SHARE = 0.05
#: A document is depleted if boilerplate is more than this share of its characters...
MAX_REMOVED = 0.7
#: ...or fewer words than this are left.
MIN_WORDS = 20


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normal_lines(text: Column) -> Column:
    """The text's lines in a form for comparison: lower case, digits alike,
    single blanks. Lines without a word are empty.

    The whole text is rewritten before it is split, and single blanks match
    nothing, which is much faster than line by line.
    """
    blanks = F.regexp_replace(F.lower(text), r"[\x20\t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.transform(lines_of(F.regexp_replace(blanks, "[0-9]+", "0")), F.trim)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def boilerplate_lines(documents: DataFrame, host: str, min_documents: int = MIN_DOCUMENTS,
                      min_share: float = MIN_SHARE) -> DataFrame:
    """``host, boilerplate``: per host an array with the hashes of its lines
    above the limits.

    Documents are told apart by their longest line that few texts of the host
    have, so a long notice does not make its pages one document. Where nearly
    all of a text (more than ``MAX_REMOVED``) is shared, it is a copy or near
    copy, told apart by its longest line of all: copies count once and do not
    turn their own text into boilerplate.
    A host has at most (lines per document / ``min_share``) such lines.
    """
    hashes = F.transform(F.filter("lines", lambda line: line != ""),
                         lambda line: F.struct(F.length(line).alias("chars"), F.xxhash64(line).alias("line")))
    texts = saved(documents.select(F.col(host).alias("host"), normal_lines(F.col("text")).alias("lines"))
                  .select("host", F.xxhash64("lines").alias("text"), F.array_distinct(hashes).alias("lines"))
                  .dropDuplicates(["host", "text"]), "line-hashes")
    each = texts.select("host", "text", F.explode("lines").alias("of_text"))
    shared = saved(each.groupBy(F.col("host").alias("owner"), F.col("of_text.line").alias("shared"))
                   .agg(F.count("*").alias("texts")).where(F.col("texts") >= min_documents).drop("texts"),
                   "shared-lines")
    own = F.max(F.when(F.col("shared").isNull(), F.col("of_text")))
    shared_chars = F.sum(F.when(F.col("shared").isNull(), 0).otherwise(F.col("of_text.chars")))
    document = F.when(shared_chars > MAX_REMOVED * F.sum("of_text.chars"), F.max("of_text")).otherwise(own)
    lines = saved(each.join(shared, F.col("host").eqNullSafe(F.col("owner"))
                            & (F.col("of_text.line") == F.col("shared")), "left")
                  .groupBy("host", "text").agg(document["line"].alias("document"),
                                               F.collect_list("of_text.line").alias("lines"))
                  .select("host", "document", F.explode("lines").alias("line")).distinct(), "document-lines")
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
    totals = (lines.select(F.col("host").alias("owner"), "document").distinct()
              .groupBy("owner").agg(F.count("*").alias("all_documents")))
    # Saved, so that Spark knows its size and need not shuffle the texts if it is small.
    return saved(counts.where(F.col("documents") >= min_documents)
                 .join(totals, F.col("host").eqNullSafe(F.col("owner")))
                 .where(F.col("documents") >= min_share * F.col("all_documents"))
                 .groupBy("host").agg(F.collect_list("line").alias("boilerplate")), "boilerplate")


def _with_base_measures(rows: DataFrame) -> DataFrame:
    """Adds ``base``, a struct of measures of each text alone.

    Arrays used more than once are columns of their own steps, so Spark
    computes each once per row; windows are sorted only where some repeat.
    """
    width = 8
    text = F.coalesce("row.text", F.lit(""))
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, start: F.struct(
            (seen["n"] + start + width - F.greatest(start, seen["end"])).alias("n"),
            (start + width).alias("end")),
        lambda seen: seen["n"])

    def repeats(window: Column, at: Column) -> Column:
        beside = lambda i: F.coalesce(F.get("sorted", i)["hash"] == window["hash"], F.lit(False))
        return beside(at - 1) | beside(at + 1)

    return (
        rows.withColumn("words", words_of(F.col("row.text")))
        .withColumn("windows", F.when(F.size("words") >= width, F.transform(
            F.sequence(F.lit(1), F.size("words") - width + 1),
            lambda i: F.xxhash64(F.slice("words", i, F.lit(width))))))
        .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("repeats", F.sort_array(F.transform(F.filter("sorted", repeats), lambda w: w["at"])))
        .withColumn("lines", F.filter(
            lines_of(F.col("row.text")), lambda line: F.ltrim(line, F.lit(" \t\x0b\f\r")) != ""))
        .withColumn("base", F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))
        .drop("words", "windows", "sorted", "repeats", "lines"))


def judge_documents(documents: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS,
                    min_share: float = MIN_SHARE, max_removed: float = MAX_REMOVED,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with a struct ``quality`` (replacing a column of that name).

    It holds the text's measures ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``; ``base_failed`` (under 20 words, or over 30 %
    of them in repeated windows); ``text`` without the host's boilerplate
    lines; and ``kept``, false if the base rules fail or the text is depleted.
    A null text has no words and is not kept. Documents without a host form a
    host of their own. Repeated rows are judged alike and all returned.
    """
    columns = [c for c in documents.columns if c != "quality"]
    hosts = boilerplate_lines(documents, host, min_documents, min_share)
    joined = (documents.select(F.struct(*columns).alias("row"))
              .join(hosts, F.col(f"row.{host}").eqNullSafe(F.col("host")), "left"))
    marked = F.zip_with(lines_of(F.col("row.text")), normal_lines(F.col("row.text")), lambda line, normal: F.struct(
        line.alias("line"), F.array_contains("boilerplate", F.xxhash64(normal)).alias("boilerplate")))
    pick = lambda removed: F.array_join(F.transform(
        F.filter("marked", lambda m: m["boilerplate"] == removed), lambda m: m["line"]), "\n")
    judged = (
        _with_base_measures(joined)
        .withColumn("marked", F.when(F.col("boilerplate").isNotNull(), marked))
        .withColumn("removed", F.coalesce(pick(True), F.lit("")))
        .withColumn("left", F.when(F.col("removed") == "", F.col("row.text")).otherwise(pick(False)))
        .withColumn("failed", (F.col("base.n_words") < 20)
                    | (100 * F.col("base.n_repeat_words") > 30 * F.col("base.n_words")))
        .withColumn("depleted", (F.col("removed") != "") & (
            (F.length("removed") > max_removed * F.length("row.text"))
            | (F.col("base.n_words") - F.size(words_of(F.col("removed"))) < min_words))))
    return judged.select("row.*", F.struct(
        "base.*", F.col("failed").alias("base_failed"), F.col("left").alias("text"),
        (~F.col("failed") & ~F.col("depleted")).alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and verdict of all ``documents``, by their sources."""
    return (judge_documents(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "quality.*").drop("text"))
