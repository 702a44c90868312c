"""Near-duplicate texts by SimHash, found with a generalised pigeonhole search in Hamming space.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word shingles.  Two texts
are linked when their fingerprints differ in at most ``max_distance`` bits.  To find all such pairs without
comparing everything, the bits are dealt into parts.  If thresholds per part sum to ``max_distance - parts + 1``,
two linked fingerprints must agree to within the threshold in at least one part (a threshold of -1 skips the part).

* Correlated bits share a part, so that the frequent combinations concentrate there and can be avoided.
* Every fingerprint gets its own thresholds: a dynamic programme picks those with the fewest expected candidates,
  estimated from bit-pattern counts over all fingerprints.
* It then probes the values near its own in each part, and a join with the index of part values yields candidates,
  which are verified with the full bit distance.

Equal fingerprints are folded into one class before the search, so copies of a text cost nothing, and a
fingerprint has at most some two thousand neighbours within two bits, so no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import hashed_share, node, smallest_nodes

BITS = 64
HASH_SEED = 42
#: A pattern-count table has 2**SLICE entries.
SLICE = 11


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of UTF-8 text; 0 without words."""
    words = text.lower().split() if text else []  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - span + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[span - 1 :].tolist())), np.uint64, len(starts)
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a string column as a bigint holding the 64 bits; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def of_batch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return of_batch(text.cast("binary"))


def _bit_agreement(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of fingerprint bits, from sums over all fingerprints."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _bits(batch.column(0)).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(BITS * BITS)), "n": pa.array(total.ravel())})

    rows = prints.select("fp").mapInArrow(sums, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for row in rows:
        both[row["cell"]] = row["n"]
    both = both.reshape(BITS, BITS) / max(1, prints.count())
    mean = np.diag(both)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(both - np.outer(mean, mean)) / np.outer(spread, spread)


def _bits(column: pa.Array) -> np.ndarray:
    values = np.ascontiguousarray(column.to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(values, axis=1, bitorder="little")


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equally large parts, each grown from a seed by the bit that agrees best with its members."""
    free, groups = set(range(len(agreement))), []
    for left in range(parts, 0, -1):
        size = -(-len(free) // left)
        pool = sorted(free)
        group = [max(pool, key=lambda b: (agreement[b, pool].sum(), -b))]
        while len(group) < size:
            group.append(max((b for b in pool if b not in group), key=lambda b: (agreement[b, group].sum(), -b)))
        groups.append(sorted(group))
        free -= set(group)
    return groups


def part_values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into an integer."""
    prints = prints.view(np.uint64)
    out = np.zeros(len(prints), np.uint64)
    for k, b in enumerate(bits):
        out |= ((prints >> np.uint64(b)) & np.uint64(1)) << np.uint64(k)
    return out.view(np.int64)


def _masks(width: int, distance: int) -> np.ndarray:
    """Every pattern of ``width`` bits with exactly ``distance`` ones."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(width), distance)], np.uint64).view(np.int64)


def _slices(groups: list[list[int]]) -> list[tuple[int, list[int]]]:
    """Each part's bits in runs short enough for a table of pattern counts."""
    return [(p, bits[at : at + SLICE]) for p, bits in enumerate(groups) for at in range(0, len(bits), SLICE)]


def _near_shares(prints: DataFrame, groups: list[list[int]], max_distance: int) -> list[np.ndarray]:
    """Per slice of bits: the share of all fingerprints at each distance from each pattern."""
    slices = _slices(groups)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(slices), 1 << SLICE), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i, (_, bits) in enumerate(slices):
                total[i] += np.bincount(part_values(values, bits), minlength=1 << SLICE)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size)), "n": pa.array(total.ravel())})

    rows = prints.select("fp").mapInArrow(counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(len(slices) << SLICE)
    for row in rows:
        flat[row["cell"]] = row["n"]
    tables = flat.reshape(len(slices), -1) / max(1.0, flat[: 1 << SLICE].sum())
    at = np.arange(1 << SLICE)
    return [
        np.stack([sum(table[at ^ mask] for mask in _masks(len(bits), d)) if d <= len(bits) else 0 * table for d in range(max_distance + 1)], axis=1)
        for table, (_, bits) in zip(tables, slices)
    ]


def choose_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Thresholds with the least total cost whose sum is ``max_distance - parts + 1``.

    ``costs`` is (rows, parts, max_distance + 2), for the thresholds -1 to ``max_distance``.  A dynamic programme
    over the parts keeps, for each sum reached so far, the cheapest way there.
    """
    rows, parts, levels = costs.shape
    best = np.full((rows, parts * (levels - 1) + 1), np.inf)
    best[:, 0] = 0
    taken = []
    for p in range(parts):
        step, pick = np.full_like(best, np.inf), np.zeros(best.shape, np.int64)
        for level in range(levels):
            cost = np.full_like(best, np.inf)
            cost[:, level:] = best[:, : best.shape[1] - level] + costs[:, p, level, None]
            better = cost < step
            step, pick = np.where(better, cost, step), np.where(better, level, pick)
        best = step
        taken.append(pick)
    at = np.full(rows, max_distance + 1)  # the sum of levels, each one above its threshold
    out = np.zeros((rows, parts), np.int64)
    for p in range(parts - 1, -1, -1):
        out[:, p] = taken[p][np.arange(rows), at]
        at = at - out[:, p]
    return out - 1


@dataclass
class Layout:
    """The bits dealt into parts, with what tells how many fingerprints lie near a value in each part."""

    groups: list[list[int]]
    slices: list[tuple[int, list[int]]]
    shares: list[np.ndarray]
    max_distance: int

    def costs(self, values: np.ndarray, total: int) -> np.ndarray:
        """Expected candidates among ``total`` fingerprints plus probes, for each value, part and threshold from -1."""
        costs = np.zeros((len(values), len(self.groups), self.max_distance + 2))
        for p, bits in enumerate(self.groups):
            near = np.zeros((len(values), self.max_distance + 1))
            near[:, 0] = 1
            for (owner, run), table in zip(self.slices, self.shares):
                if owner == p:
                    here = table[part_values(values, run)]
                    near = np.stack([sum(near[:, i] * here[:, d - i] for i in range(d + 1)) for d in range(self.max_distance + 1)], axis=1)
            probes = np.cumsum([comb(len(bits), d) for d in range(self.max_distance + 1)])
            costs[:, p, 1:] = total * np.cumsum(near, axis=1) + probes
        return costs

    def mean_cost(self, values: np.ndarray, total: int) -> float:
        """The cost of a fingerprint under its best thresholds, on average."""
        costs = self.costs(values, total)
        levels = choose_thresholds(costs, self.max_distance) + 1
        return float(np.take_along_axis(costs, levels[:, :, None], axis=2).sum() / max(1, len(values)))


def layouts(prints: DataFrame, max_distance: int) -> list[Layout]:
    """The bits in one part, in two, and so on: wider parts mean fewer candidates and more probes."""
    agreement = _bit_agreement(prints)
    dealt = [group_bits(agreement, parts) for parts in range(1, max_distance + 2)]
    shares = iter(_near_shares(prints, [bits for groups in dealt for bits in groups], max_distance))
    return [Layout(groups, slices, [next(shares) for _ in slices], max_distance) for groups in dealt for slices in [_slices(groups)]]


def near_pairs(prints: DataFrame, max_distance: int = 2, parts: int | None = None) -> DataFrame:
    """Pairs (a, b), a < b as signed numbers, of the distinct fingerprints in column ``fp`` that differ in at most
    ``max_distance`` bits.

    Without ``parts``, their number is the one with the least expected cost, judged on about a thousand fingerprints,
    so the candidates of a fingerprint stay few however many there are.
    """
    total = prints.count()
    sample = np.array([r["fp"] for r in prints.filter(hashed_share(F.col("fp"), 1_000, total)).select("fp").collect()], np.int64)
    choices = [c for c in layouts(prints, max_distance) if parts in (None, len(c.groups))]
    layout = min(choices, key=lambda choice: choice.mean_cost(sample, total))
    groups, parts = layout.groups, len(layout.groups)

    def keys(probing: bool):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                chosen = choose_thresholds(layout.costs(values, total), max_distance) if probing else np.zeros((len(values), parts), np.int64)
                for p, bits in enumerate(groups):
                    own = part_values(values, bits)
                    for d in range(max_distance + 1 if probing else 1):
                        rows = chosen[:, p] >= d
                        masks = _masks(len(bits), d)
                        if rows.any() and len(masks):
                            near = (own[rows, None] ^ masks[None, :]).ravel()
                            yield pa.RecordBatch.from_pydict(
                                {"part": pa.array(np.full(len(near), p, np.int32)), "value": pa.array(near), "fp": pa.array(np.repeat(values[rows], len(masks)))}
                            )

        return of_batches

    schema = "part int, value bigint, fp bigint"
    probes = prints.select("fp").mapInArrow(keys(True), schema).withColumnRenamed("fp", "a")
    index = prints.select("fp").mapInArrow(keys(False), schema).withColumnRenamed("fp", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return probes.join(index, ["part", "value"]).filter(close).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fp, component_id, chosen): each document's fingerprint, the smallest id reachable over links, its own
    included, and whether it is its group's representative, a row with that id.

    A null or empty text has fingerprint 0 and is linked like any other.  Rows that repeat an id are documents of
    their own; repeats of a whole representative are all marked ``chosen``.  A document without an id takes part,
    and ``component_id`` is null only where no linked document has an id.  Other columns are ignored; an empty
    table gives no rows.
    """
    marked = docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fp")).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    named = classes.select("fp", node(F.col("low"), F.col("fp")).alias("node"))
    links = (
        near_pairs(classes, max_distance)
        .join(named.select(F.col("fp").alias("a"), F.col("node").alias("u")), "a")
        .join(named.select(F.col("fp").alias("b"), F.col("node").alias("v")), "b")
        .select("u", "v")
    )
    linked = smallest_nodes(links)
    groups = named.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("group")).checkpoint()
    chosen = (F.col("fp") == F.col("group.key")) & F.col("doc_id").eqNullSafe(F.col("group.low"))
    return marked.join(groups, "fp").select("doc_id", "fp", F.col("group.low").alias("component_id"), chosen.alias("chosen"))


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs``, all columns as they are, with one document of each group of near duplicates: the one with the
    smallest id, or any one of several equal ones, or of a group without ids."""
    found = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
    per_id = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("chosen").alias("chosen")).filter("chosen").checkpoint()
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"))
    plain = per_id.filter("rows = 1 and doc_id is not null")
    kept = whole.join(plain, F.col("id") == F.col("doc_id"), "left_semi").select("doc")
    repeated = per_id.filter("rows > 1 or doc_id is null")
    if repeated.isEmpty():
        return kept.select("doc.*")
    # An id on several rows does not tell which of them was chosen: their texts do.
    unclear = whole.join(repeated, F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    printed = unclear.withColumn("print", fingerprint(F.col(f"doc.{text_column}"), shingle_words))
    pairs = found.filter("chosen").select("doc_id", "fp")
    one = printed.join(pairs, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("print") == F.col("fp")), "left_semi").groupBy("id", "print")
    return kept.unionByName(one.agg(F.first("doc").alias("doc")).select("doc")).select("doc.*")
