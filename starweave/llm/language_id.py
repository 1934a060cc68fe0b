"""Language identification with a sparse linear model.

A text becomes a TF-IDF vector of hashed character n-grams. Multinomial
logistic regression on it is trained with follow-the-regularised-leader
(FTRL-Proximal), whose L1 part keeps the model sparse and whose L2 part keeps
it stable, and a temperature fitted on texts it has not seen turns its scores
into calibrated probabilities. The model is fitted to a bounded sample; the
document frequencies cover all labelled texts, and every text is predicted
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starweave.session import read_table

#: Hash buckets of the n-grams, and the n-gram widths in characters.
BUCKETS = 1 << 14
WIDTHS = (1, 2, 3, 4)
#: At most this many labelled texts are drawn for the fit...
TRAINING_TEXTS = 4_000
#: ...of which this share only sets the temperature.
CALIBRATION_SHARE = 0.2
UNDETERMINED = "und"
#: Ranges of text hashes that are searched side by side for the lowest ones.
_RANGES = 1024
#: Text is hashed in blocks of this many characters, which bounds the memory for long texts.
_BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for first in range(0, len(data), _BLOCK):
        block = data[first:first + _BLOCK + max(WIDTHS) - 1]
        grams = np.zeros(len(block), dtype=np.uint32)
        for width in range(1, max(WIDTHS) + 1):
            starts = min(_BLOCK, len(block) - width + 1)
            if starts <= 0:
                break
            grams = grams[:starts] * np.uint32(0x01000193) + block[width - 1:width - 1 + starts]
            if width in WIDTHS:
                mixed = (grams + np.uint32(width)) * np.uint32(2654435761)
                counts += np.bincount(mixed >> np.uint32(32 - 14), minlength=BUCKETS)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text, scaled to unit length."""
    where = np.flatnonzero(counts)
    weights = np.log1p(counts[where]) * idf[where]
    return where, weights / max(float(np.sqrt(weights @ weights)), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x buckets
    idf: np.ndarray
    temperature: float = 1.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        where, x = tf_idf(counts, self.idf)
        return self.weights[:, where] @ x

    def predict(self, text: str) -> tuple[str, float]:
        chances = softmax(self.scores(ngram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_ftrl(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02,
             epochs: int = 3, seed: int = 7) -> np.ndarray:
    """Weights of multinomial logistic regression, one text at a time.

    Each coordinate keeps its summed gradients ``z`` and squared gradients
    ``n``; its weight is zero while ``|z|`` is within the L1 penalty.
    """
    z, n = np.zeros((classes, BUCKETS)), np.zeros((classes, BUCKETS))

    def weights(where) -> np.ndarray:
        pull = z[:, where]
        rate = (beta + np.sqrt(n[:, where])) / alpha + l2
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / rate)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            where, x = texts[i]
            w = weights(where)
            error = softmax(w @ x)
            error[labels[i]] -= 1
            gradient = error[:, None] * x
            squares = n[:, where]
            step = (np.sqrt(squares + gradient ** 2) - np.sqrt(squares)) / alpha
            z[:, where] += gradient - step * w
            n[:, where] = squares + gradient ** 2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 5, 60)
    chances = [softmax(scores / t)[np.arange(len(labels)), labels] for t in grid]
    return float(grid[np.argmax([np.log(np.maximum(c, 1e-12)).mean() for c in chances])])


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Texts in all, and texts that hold an n-gram of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found += ngram_counts(text.as_py()) > 0
                rows += 1
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *buckets], pa.int64()), pa.array([rows, *found[buckets]], pa.int64())],
            names=["bucket", "texts"])

    totals = (texts.select("text").mapInArrow(count, "bucket long, texts long")
              .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect())  # BUCKETS rows at most
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in totals:
        found[row.bucket] = row.texts
    return int(found[-1]), found[:-1]


def different_texts(rows: DataFrame, count: int) -> list[Row]:
    """``text, lang`` of ``count`` different texts of each language, the ones
    whose text hashes lowest.

    The hashes alone tell how far to read, so that few texts are compared. The
    rows are read twice, whatever the number of languages.
    """
    hashed = rows.select("text", "lang", F.xxhash64("text").alias("hash"))
    lowest = hashed.select("lang", "hash").distinct()
    # First within ranges of a language, so that no task gets all hashes of one.
    for group in (["lang", F.pmod("hash", F.lit(_RANGES))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        lowest = lowest.withColumn("place", place).where(F.col("place") <= count).drop("place")
    last = lowest.groupBy("lang").agg(F.max("hash").alias("last"))  # one row for each language
    drawn = hashed.join(F.broadcast(last), "lang").where("hash <= last").select("text", "lang", "hash").distinct()
    return sorted(drawn.collect(), key=lambda r: (r.lang, r.hash, r.text))


def fit_language_model(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit to rows ``text, lang``; None if there is no labelled text.

    At most ``training_texts`` different texts are drawn, as many of each
    language as far as they go.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("text", "lang")
    total, found = document_frequencies(labelled)
    if not total:
        return None
    idf = np.log((1 + total) / (1 + found)) + 1
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    drawn = different_texts(labelled, max(training_texts // len(languages), 1))
    vectors = [tf_idf(ngram_counts(r.text), idf) for r in drawn]
    labels = np.array([languages.index(r.lang) for r in drawn])
    order = np.random.default_rng(11).permutation(len(drawn))
    held = order[:int(CALIBRATION_SHARE * len(drawn))]
    kept = order[len(held):]
    weights = fit_ftrl([vectors[i] for i in kept], labels[kept], len(languages))
    model = LanguageModel(languages, weights, idf)
    scores = np.array([weights[:, where] @ x for where, x in (vectors[i] for i in held)])
    model.temperature = fit_temperature(scores, labels[held])
    return model


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Repeated rows get equal answers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # languages x BUCKETS weights

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for batch in texts:
            found = [fitted.predict(t) if fitted and t and any(map(str.isalpha, t))
                     else (UNDETERMINED, 0.0) for t in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return (documents.select("doc_id", predict("text").alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))


def fold(doc_id: str) -> Column:
    """Fold 0 to 3 of a document id; ids that are null are in fold 0."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "utf-8")) % 4, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``. Fold 2 of the ids is held out: the model
    never sees its labels, so its accuracy there is honest."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id") == 2)
    model = fit_language_model(documents.where(~F.col("held_out")))
    return (identify_languages(documents, model)
            .select("doc_id", (fold("doc_id") == 2).alias("held_out"), "lang_pred", "score"))
