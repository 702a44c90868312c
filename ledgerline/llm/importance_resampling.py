"""Draw documents that resemble a target corpus: importance resampling on hashed n-grams.

Runs of one to three words fall into a fixed number of buckets.  A bucket gains by how much likelier it is in the target
than in the documents, a document's weight is the sum of its buckets' gains, and Gumbel noise turns the highest
weights into a random draw without replacement.  The cut-off is found by bisection: each job counts exactly how many
rows lie beyond a few thresholds, so no task or driver ever holds the rows in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import split_words
from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.sinks.tables import checkpoint_root

#: Bytes of a text whose words are looked at together.
BLOCK_BYTES = 1 << 20
#: Thresholds that one counting job tries.
THRESHOLDS = 31
_GAIN_UNITS = 1000


def _feature_buckets(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text, its number of words and the buckets of all runs of one to three words ending there."""
    before: list[bytes] = []
    begin = 0
    while begin < len(text):
        end = begin + BLOCK_BYTES
        if end < len(text):
            # A separator is any ASCII byte that is no letter or digit; a word may be longer than a block.
            while end < len(text) and (text[end] >= 128 or chr(text[end]).isalnum()):
                end += 1
        new = split_words(text[begin:end])
        words = before + new
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))  # a checksum goes on from that of the words before
        three = list(map(crc32, spaced[2:], two))
        known = len(before)
        yield len(new), np.array(one[known:] + two[max(0, known - 1) :] + three[max(0, known - 2) :], np.int64) % buckets
        before, begin = words[-2:], end


def bucket_counts(texts: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends its sums only."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    for _, found in _feature_buckets(text.as_buffer().to_pybytes(), buckets):
                        total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    found = texts.select(F.col(text_column).alias("text")).mapInArrow(of_partition, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log of each bucket's smoothed share in the target over that in the source, in thousandths, rounded down."""
    total_s, total_t, size = int(source.sum()), int(target.sum()), len(source)
    ratios = [(t + 1) * (total_s + size) / ((s + 1) * (total_t + size)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(_GAIN_UNITS * math.log(r)) for r in ratios], np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """A struct of a text's ``n_words``, ``n_features`` and ``weight``; a null text has none of each."""
    schema = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            if text.is_valid:
                for n_words, found in _feature_buckets(text.as_buffer().to_pybytes(), len(gains)):
                    rows[:, i] += n_words, len(found), gains[found].sum()
        return pa.StructArray.from_arrays([pa.array(r) for r in rows], fields=list(schema))

    return of_batch(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Repeatable Gumbel noise in thousandths, rounded down, from a hash of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-_GAIN_UNITS * F.log(-F.log(share)))


def first_rows(rows: DataFrame, order: Sequence[str], n: int) -> Column:
    """A condition that the first ``n`` rows in ascending order of the whole-number columns ``order`` meet.

    The last value that is wholly or partly in is found by counting how many rows lie at or below thresholds; the rows
    that share it are told apart by the next column.  ``rows`` is read once for every job, so it should be persisted.
    """
    column, *rest = order
    low, high, count = rows.agg(F.min(column), F.max(column), F.count(F.lit(1))).first()
    if n <= 0 or not count:
        return F.lit(False)
    if n >= count:
        return F.lit(True)
    low -= 1  # fewer than n rows are at or below low, at least n at or below high
    below, upto = 0, count
    while high - low > 1:
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} - {low})
        found = rows.agg(*(F.count_if(F.col(column) <= F.lit(t)) for t in tried)).first()
        for threshold, at_most in zip(tried, found):
            if at_most >= n:
                high, upto = threshold, at_most
                break
            low, below = threshold, at_most
    if upto == n or not rest:
        return F.col(column) <= F.lit(high)
    return (F.col(column) < F.lit(high)) | ((F.col(column) == F.lit(high)) & first_rows(rows.filter(F.col(column) == F.lit(high)), rest, n - below))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = (5, 100),
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and, for those drawn, ``rank``.

    Of the documents with at least ``least_words`` words, the ``share`` (a numerator and a denominator, rounded down)
    with the highest scores is drawn, equal scores in order of the whole-number id.  A document without an id comes
    after all others of its score; of rows that repeat an id and a score, any may come first.  Null and empty texts
    weigh nothing; with an empty target all features gain alike.  The result has the id under its own name and no other
    column of ``docs``.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, text_column), bucket_counts(target, buckets, text_column))
    found = docs.select(F.col(id_column).alias("id"), text_weight(F.col(text_column), gains).alias("of"))
    scored = found.select("id", "of.*", (F.col("of.weight") + gumbel_noise(F.col("id"), seed)).alias("score"))
    largest = F.lit((1 << 63) - 1)
    scored = scored.withColumns({"falling": -F.col("score"), "tie": F.coalesce(F.col("id").cast("bigint"), largest), "row": F.monotonically_increasing_id()})
    scored = scored.checkpoint()
    eligible = scored.filter(F.col("n_words") >= least_words)
    n = share[0] * eligible.count() // share[1]
    drawn = (F.col("n_words") >= least_words) & first_rows(eligible, ["falling", "tie", "row"], n)
    ranked = assign_consecutive_keys(scored.filter(drawn), ["falling", "tie", "row"], 0, key="rank")
    others = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
