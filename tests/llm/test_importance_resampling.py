"""Importance resampling against a plain computation over sorted rows."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import importance_resampling as resampling
from ledgerline.llm import queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain(docs: list, target: list, least_words: int = 20) -> list[tuple]:
    """(doc_id, n_features, weight, score, rank) of every document."""
    source, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ((t for _, t in docs), target))
    n_s, n_t = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n_s + 10_000) / ((source[b] + 1) * (n_t + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: 5 * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_documents_like_the_benchmark(spark, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("text").collect()]
    got = queries.benchmark_like_documents(spark, tables)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == plain(docs, target)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = ("Ärger um 3 Uhr, " + "x" * 90 + " und-so weiter ") * 40
    whole = features(text)
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 64)
    found = list(resampling._feature_buckets(text.encode(), 10_000))
    assert len(found) > 10 and sum(n for n, _ in found) == whole[0]
    assert Counter(b for _, part in found for b in part.tolist()) == Counter(whole[1])


@pytest.mark.parametrize("n", [0, 1, 7, 50, 99, 100, 101])
def test_first_rows_under_ties(spark, n):
    rows = spark.range(100).select((F.col("id") % 3).alias("a"), (F.col("id") % 10 * 10**12).alias("b"), "id")
    want = sorted(map(tuple, rows.collect()))[:n]
    assert sorted(map(tuple, rows.filter(resampling.first_rows(rows, ["a", "b", "id"], n)).collect())) == want


def test_odd_rows(spark):
    rows = [(1, "a b c " * 10), (1, "a b c " * 10), (None, "a b c " * 10), (2, None), (3, ""), (4, "rare " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"id": F.lit("x"), "rank": F.lit(0), "row": F.lit(1), "n_words": F.lit(2)})
    target = spark.createDataFrame([("a b c",), (None,)], "text string")
    got = resampling.resample(docs, target, share=(3, 4)).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 6
    assert [tuple(r)[1:3] for r in got if r.doc_id in (2, 3)] == [(0, 0), (0, 0)]
    assert next(r for r in got if r.doc_id == 4)["rank"] is None
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0), share=(1, 1)).filter("rank is not null").count() == 4
