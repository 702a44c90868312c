"""SimHash near-duplicates against a direct comparison of all fingerprints."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import queries, simhash_dedup
from ledgerline.llm.simhash_dedup import choose_thresholds, keep_one_each, near_duplicate_groups, near_pairs


def plain_fingerprint(text, span=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + span]) for i in range(len(words) - span + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=2):
    """{doc_id: smallest id reachable} by comparing every pair."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_matches_all_pairs(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").toPandas()
    prints = {i: plain_fingerprint(t) for i, t in zip(docs.doc_id, docs.text)}
    want = plain_components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, small_tables).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_finds_every_near_pair(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [int(b) ^ sum(1 << int(x) for x in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3)]
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in flips})
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    frame = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    for parts in (1, 2, 3):
        assert {tuple(r) for r in near_pairs(frame, 2, parts).collect()} == want


def test_thresholds_cost_least():
    rng = np.random.default_rng(1)
    costs = rng.random((50, 3, 4))
    costs[:, :, 0] = 0
    chosen = choose_thresholds(costs, 2)
    assert (chosen.sum(1) == 0).all()
    options = [(a, b, c) for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == 0]
    for row, pick in zip(costs, chosen):
        assert sum(row[p, t + 1] for p, t in enumerate(pick)) == pytest.approx(min(sum(row[p, t + 1] for p, t in enumerate(o)) for o in options))


def test_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A  b\tc d"), (3, "A  b\tc d"), (None, "a b c d"), (7, None), (8, ""), (9, " "), (None, "lone words here"), (4, "x"), (4, "y z " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"fp": F.lit(1), "group": F.lit("g"), "doc": F.lit("d")})
    got = Counter((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == Counter({(5, 3): 1, (3, 3): 2, (None, 3): 1, (7, 7): 1, (8, 7): 1, (9, 7): 1, (None, None): 1, (4, 4): 2})
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, (r.text or "")[:5]) for r in kept.collect()) == Counter({(3, "A  b\t"): 1, (7, ""): 1, (None, "lone "): 1, (4, "x"): 1, (4, "y z y"): 1})
    assert near_duplicate_groups(docs.limit(0)).count() == 0 and keep_one_each(docs.limit(0)).count() == 0
    assert simhash_dedup.text_fingerprint(b"", 3) == 0


def test_candidates_of_a_fingerprint_stay_few_in_large_tables(spark):
    """The estimates of a small random table, applied to tables of up to ten billion fingerprints."""
    rng = np.random.default_rng(4)
    prints = rng.integers(-(1 << 63), (1 << 63) - 1, 20_000)
    choices = simhash_dedup.layouts(spark.createDataFrame([(int(p),) for p in prints], "fp bigint"), 2)
    best = {total: min(choices, key=lambda c: c.mean_cost(prints[:500], total)) for total in (10**5, 10**10)}
    assert len(best[10**5].groups) == 3 and len(best[10**10].groups) < 3
    assert best[10**5].mean_cost(prints[:500], 10**5) < 10 and best[10**10].mean_cost(prints[:500], 10**10) < 500
