"""Toxicity as an ordered severity, predicted by cumulative-link regression on the words of a text.

For ordered grades 0, 1, ..., g the model is P(grade <= k) = sigmoid(threshold_k - w . x): one weight per word,
shared by all thresholds.  A text's score is its expected grade, the sum over k of P(grade > k).

The words that carry weight are chosen by how far the labelled texts that hold them depart from all in the share that
reaches some grade.  Spark counts that over the labelled texts; the fit sees a bounded number of them, each reduced to
the chosen words it holds, and then every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import hashed_share
from ledgerline.llm.words import split_words


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, penalty: float = 1.0, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of greatest penalised likelihood; entry (rows[i], columns[i]) of the 0/1 matrix is set."""
    top = int(grades.max())
    shares = np.clip(np.array([(grades <= k).mean() for k in range(top)]), 1e-6, 1 - 1e-6)
    first = np.log(shares / (1 - shares))
    gaps = np.log(np.maximum(np.diff(first), 1e-3))
    point = np.concatenate((np.zeros(width), first[:1], gaps))
    mean, square = np.zeros(len(point)), np.zeros(len(point))
    for step in range(1, steps + 1):
        weights = point[:width]
        thresholds = np.cumsum(np.concatenate((point[width : width + 1], np.exp(point[width + 1 :]))))
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate(([-np.inf], thresholds, [np.inf])), -500, 500)))
        at = np.arange(len(grades))
        high, low = below[at, grades + 1], below[at, grades]
        chance = np.maximum(high - low, 1e-12)
        by_score = high + low - 1
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades + 1, high * (1 - high) / chance)
        np.add.at(by_threshold, grades, -low * (1 - low) / chance)
        by_threshold = by_threshold[1:-1]
        tail = np.cumsum(by_threshold[::-1])[::-1]  # raising a gap raises every threshold after it
        slope = np.concatenate((np.bincount(columns, by_score[rows], minlength=width) - penalty * weights, tail[:1], tail[1:] * np.exp(point[width + 1 :])))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        pace = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        point = point + pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return point[:width], np.cumsum(np.concatenate((point[width : width + 1], np.exp(point[width + 1 :]))))


def expected_severity(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -500, 500)))).sum(1)


def text_hash(text: Column) -> Column:
    """What tells texts apart for the fit; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")).cast("binary"))


def fit_documents(docs: DataFrame, grades: DataFrame, sample_rows: int = 50_000, **options) -> SeverityModel:
    """:func:`fit` on the ``docs`` (doc_id, text) that ``grades`` (doc_id, grade) names.

    The sample is drawn from ids, hashes and grades, one id for each different text.  Only the texts of these ids, about
    ``sample_rows`` at most, are fetched then; all other texts stay where they are.
    """
    hashed = docs.select("doc_id", text_hash(F.col("text")).alias("hash"))
    named = grades.select(F.col("doc_id").alias("graded"), F.col("grade").cast("int").alias("grade")).filter("grade >= 0")
    known = hashed.join(named, F.col("doc_id") == F.col("graded")).groupBy("hash").agg(F.max("grade").alias("grade"), F.min("doc_id").alias("of")).checkpoint()
    sample = F.broadcast(known.filter(hashed_share(F.col("hash"), sample_rows, known.count())))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    wanted = docs.select("doc_id", text.alias("text"), text_hash(F.col("text")).alias("found")).join(sample, (F.col("doc_id") == F.col("of")) & (F.col("found") == F.col("hash")))
    return _fit_sample(wanted.select("hash", "grade", "text").dropDuplicates(["hash"]).checkpoint(), **options)


def fit(labelled: DataFrame, text_column: str = "text", grade_column: str = "grade", sample_rows: int = 50_000, **options) -> SeverityModel:
    """Fit on about ``sample_rows`` labelled texts, chosen by a hash of the text, or on all if there are fewer; copies
    of a text count once.

    Grades are whole numbers from 0; rows without one are left out.  A word can carry weight if at least
    ``least_documents`` (6) of the texts hold it and the share of them that reaches some grade departs from that of all
    texts by ``least_departure`` (6) standard errors; the ``vocabulary`` (1,000) words that depart most do.  Without
    labels, or with one grade only, every text scores 0.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    known = labelled.select(text.alias("text"), F.col(grade_column).cast("int").alias("grade"), text_hash(F.col(text_column)).alias("hash")).filter("grade >= 0")
    share = hashed_share(F.col("hash"), sample_rows, known.agg(F.count_distinct("hash")).first()[0])
    return _fit_sample(known.filter(share).groupBy("hash").agg(F.max("grade").alias("grade"), F.min("text").alias("text")).checkpoint(), **options)


def _fit_sample(chosen: DataFrame, vocabulary: int = 1_000, least_documents: int = 6, least_departure: float = 6.0) -> SeverityModel:
    """:func:`fit` on different texts: (hash, grade, text)."""
    count, top = chosen.agg(F.count("*"), F.max("grade")).first()
    if not count or not top:
        return SeverityModel({}, np.zeros(0))
    reached = [F.avg((F.col("grade") >= k).cast("double")) for k in range(1, top + 1)]
    shares = [(k, share) for k, share in enumerate(chosen.agg(*reached).first()) if 0 < share < 1]
    if not shares:
        return SeverityModel({}, np.zeros(0))

    @F.arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(split_words(t.as_py()))) for t in texts], pa.list_(pa.binary()))

    held = chosen.select(F.explode(distinct_words("text")).alias("word"), "grade").groupBy("word").agg(F.count("*").alias("n"), F.array(*reached).alias("reached"))
    departure = F.array_max(F.array(*(F.abs(F.get("reached", F.lit(k)) - p) * F.sqrt("n") / (p * (1 - p)) ** 0.5 for k, p in shares)))
    words = [bytes(r["word"]) for r in held.filter((F.col("n") >= least_documents) & (departure >= least_departure)).orderBy(departure.desc(), "word").limit(vocabulary).collect()]
    place = {w: i for i, w in enumerate(words)}

    @F.arrow_udf("array<int>")
    def chosen_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(place[w] for w in place.keys() & set(split_words(t.as_py()))) for t in texts], pa.list_(pa.int32()))

    sample = sorted(chosen.select("hash", chosen_words("text").alias("words"), "grade").collect())
    rows = np.repeat(np.arange(len(sample)), [len(r["words"]) for r in sample])
    columns = np.array([w for r in sample for w in r["words"]], np.int64)
    weights, thresholds = fit_thresholds(rows, columns, np.array([r["grade"] for r in sample]), len(words))
    return SeverityModel(dict(zip(words, weights.tolist())), thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade of a text; a null text counts as empty and gets that of a text without any weighted word."""

    @F.arrow_udf("double")
    def of_batch(texts: pa.Array) -> pa.Array:
        weights = model.weights
        scores = np.array([sum(weights[w] for w in sorted(weights.keys() & set(split_words(t.as_py())))) for t in texts], np.float64)
        return pa.array(expected_severity(scores, model.thresholds))

    return of_batch(text.cast("binary"))


def remove_toxic(docs: DataFrame, model: SeverityModel, text_column: str = "text", reject_from: float = 0.5) -> DataFrame:
    """``docs``, all columns as they are, without those whose expected severity reaches ``reject_from``."""
    return docs.filter(severity(F.col(text_column), model) < reject_from)
