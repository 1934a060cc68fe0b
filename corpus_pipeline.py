"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import contamination, line_dedup, line_quality, ngram_join, packing
from starweave.llm.components import saved_alone
from starweave.session import read_table


#: Columns that the stages know; others are carried along out of their way.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _other_columns_apart(stage: Stage) -> Stage:
    """Runs ``stage`` with all further columns in one struct, so that none of
    their names can clash with a column that an operator adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, tables_dir)
        apart = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*others).alias("other_columns"))
        return stage(spark, apart, tables_dir).select(
            *[F.col(f"other_columns.`{c}`").alias(c) if c in others else c for c in docs.columns])
    return run_stage


def _with_text(documents: DataFrame, text: str) -> list[Column]:
    """The columns of ``documents`` with the new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(c)).alias(c) for c in documents.columns]


def _without_repeats(docs: DataFrame, keep_copies: bool = False) -> DataFrame:
    changed = line_dedup.drop_repeated_lines(docs, keep_copies=keep_copies)
    return changed.select(*_with_text(docs, "text")).where("trim(text) <> ''")


@_other_columns_apart
def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (null and empty texts do), and
    boilerplate lines of the rest."""
    # Saved first: a filter on the verdict would be pushed below the measures and repeat them.
    return saved_alone(spark, "judged", lambda: line_quality.judge_documents(docs).select(
        *_with_text(docs, "quality.text"), F.col("quality.kept").alias("kept"))).where("kept").drop("kept")


@_other_columns_apart
def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; documents left without text go.
    Copies keep theirs until they are compared as a whole."""
    return _without_repeats(docs, keep_copies=True)


@_other_columns_apart
def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the
    smallest id (one without id only if none has one):
    five-word n-grams with a Jaccard similarity of 0.8 or more. Then drop the
    lines that those kept still repeat."""
    def first_of_groups() -> DataFrame:
        rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
        return (ngram_join.similar_documents(docs, width=5, percent=80).groupBy("component")
                .agg(F.min(rank).alias("first")).select("first.doc_id", "first.text_hash"))

    def kept() -> DataFrame:
        first = saved_alone(spark, "first-of-groups", first_of_groups).toDF("first_id", "first_hash")
        return (docs.join(first, (F.xxhash64("text") == F.col("first_hash")) & docs["doc_id"].eqNullSafe(F.col("first_id")),
                          "left_semi").dropDuplicates(["doc_id", "text"]))

    return _without_repeats(saved_alone(spark, "without-copies", kept))


@_other_columns_apart
def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return (contamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
            .where(F.size("leaks") == 0).select(docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result and helper tables
    are deleted once the next stage's result is written."""
    def result_of(stages: list[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_table(spark, tables_dir, "documents")
        *before, (name, stage) = stages
        return saved_alone(spark, name.replace(" ", "-"), lambda: stage(spark, result_of(before), tables_dir))

    return result_of(STAGES)
