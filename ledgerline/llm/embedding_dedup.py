"""Near-duplicate embeddings by cosine similarity, found with an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of codewords form a grid of cells, far finer than the
codebooks are large.  Every vector lies in the cell of its two nearest codewords, and looks for partners in the cells
nearest to itself, in the order in which the sum of both distances grows (the multi-sequence order), as many as are
needed to meet a vector of the least similarity with the target recall: both one displaced in any direction and the
partners that sampled vectors really have among all rows.  What a cell holds is then compared exactly,
in double precision, in blocks of bounded size.

The codebooks grow with the square root of the table, and so does the sample they are fitted on; every vector is indexed
and searched.  Equal vectors are folded into one
class first.  Dense groups of different vectors are compared block by block, and each block reports link counts and a
spanning forest instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import hashed_share, node, smallest_nodes

#: Vectors on either side of a comparison, about.
BLOCK = 1024
#: Vectors that a cell holds on average.
CELL_ROWS = 256


@dataclass
class MultiIndex:
    width: int
    books: tuple[np.ndarray, np.ndarray]
    visits: int


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of unit length in double precision, short ones padded with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (book**2).sum(1)[None, :] - 2 * rows @ book.T


def fit_codebook(rows: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means."""
    book = rows[rng.choice(len(rows), size, replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, book).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, rows)
        book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return book


def visits_until(rows: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many cells each row visits until it comes to the cell given for it."""
    half, size = books[0].shape[1], len(books[1])
    needed = np.empty(len(rows), np.int64)
    for at in range(0, len(rows), BLOCK):
        part = slice(at, at + BLOCK)
        first, second = _distances(rows[part, :half], books[0]), _distances(rows[part, half:], books[1])
        own = np.arange(len(first))
        reach = first[own, cells[part] // size] + second[own, cells[part] % size]
        second.sort(axis=1)
        needed[part] = [np.searchsorted(s, r - f).sum() + 1 for f, s, r in zip(first, second, reach)]
    return needed


def nearest_cells(rows: np.ndarray, index: MultiIndex) -> np.ndarray:
    """The cells each row visits, its own first.

    Both codebooks are sorted by distance; a cell (i, j) of that order comes after the (i + 1)(j + 1) - 1 cells it
    dominates, so the first ``visits`` cells lie where (i + 1)(j + 1) <= visits, and only those are compared.
    """
    half, size = index.books[0].shape[1], len(index.books[1])
    first, second = _distances(rows[:, :half], index.books[0]), _distances(rows[:, half:], index.books[1])
    by_first, by_second = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    i, j = np.array([(i, j) for i in range(min(len(index.books[0]), index.visits)) for j in range(min(size, index.visits // (i + 1)))]).T
    at = np.arange(len(rows))[:, None]
    sums = first[at, by_first[:, i]] + second[at, by_second[:, j]]
    picked = sums.argsort(1, kind="stable")[:, : index.visits]
    return (by_first[:, i] * size + by_second[:, j])[at, picked]


def codewords(rows: int) -> int:
    """The size of each codebook: the grid grows with the table, so that its cells do not."""
    return max(1, round((rows / CELL_ROWS) ** 0.5))


def fit_index(sample: np.ndarray, rows: int, least_cosine: float, target_recall: float, seed: int = 3) -> MultiIndex:
    """Codebooks for ``rows`` vectors, and the visits after which a vector exactly ``least_cosine`` away is met with
    ``target_recall``, measured with such partners made for sampled vectors."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    size = min(codewords(rows), len(sample))
    half = (width + 1) // 2
    books = fit_codebook(sample[:, :half], size, rng), fit_codebook(sample[:, half:], size, rng)
    probe = sample[:1000]
    side = rng.normal(size=probe.shape)
    side -= (side * probe).sum(1, keepdims=True) * probe
    side /= np.maximum(np.sqrt((side**2).sum(1, keepdims=True)), 1e-12)
    partner = least_cosine * probe + (1 - least_cosine**2) ** 0.5 * side
    home = nearest_cells(partner, MultiIndex(width, books, 1))[:, 0]
    needed = visits_until(probe, home, books)
    return MultiIndex(width, books, int(np.ceil(np.quantile(needed, target_recall))))


def real_visits(classes: DataFrame, probe: np.ndarray, index: MultiIndex, target_recall: float, least_cosine: float) -> int:
    """The visits after which sampled vectors meet their partners among all ``classes`` with ``target_recall``.

    Every row is compared with every sampled vector, in blocks; only the numbers of partners met after so many visits,
    rounded up by a twelfth at most, are gathered.  Each sampled vector with partners counts the same, however many it
    has.
    """
    shared = classes.sparkSession.sparkContext.broadcast((probe, index))

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe, index = shared.value
        cells = len(index.books[0]) * len(index.books[1])
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = unit_rows(batch.column(0).slice(at, BLOCK), index.width)
                cosines = probe @ rows.T
                # A sampled vector is no partner of its own.
                p, row = np.nonzero((cosines >= least_cosine) & (cosines < 1 - 1e-12))
                if len(p):
                    found, n = np.unique(p * cells + nearest_cells(rows, MultiIndex(index.width, index.books, 1))[row, 0], return_counts=True)
                    needed = visits_until(probe[found // cells], found % cells, index.books)
                    level = np.ceil(np.log2(needed) * 9 - 1e-9)
                    yield pa.RecordBatch.from_pydict({"probe": pa.array(found // cells, pa.int32()), "level": pa.array(level, pa.int32()), "n": pa.array(n, pa.int64())})

    met = classes.select("embedding").mapInArrow(partners, "probe int, level int, n bigint").groupBy("probe", "level").agg(F.sum("n").alias("n")).collect()
    if not met:
        return 1
    p, level, n = np.array([tuple(r) for r in met], np.int64).T
    needed = np.minimum(np.ceil(2 ** (level / 9) - 1e-6), len(index.books[0]) * len(index.books[1])).astype(np.int64)
    share = n / np.bincount(p, n)[p]
    by = needed.argsort(kind="stable")
    reached = share[by].cumsum() / share.sum()
    return int(needed[by][min(np.searchsorted(reached, target_recall), len(by) - 1)])


_FOUND = "key bigint, links bigint, low bigint, root bigint, root_low bigint"


def _compare(least_cosine: float, width: int):
    """Links within one block: what each vector gains, and its root in the block's spanning forest."""

    def of_block(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        data = {c: block.column(c).to_numpy() for c in ("key", "copies", "cell", "size")}
        low = block.column("low").to_pylist()
        rows = unit_rows(block.column("embedding").chunk(0), width)
        visits = np.stack(block.column("visits").to_numpy())
        asks = block.column("asks").to_numpy()
        q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
        a, b = np.nonzero(rows[q] @ rows[m].T >= least_cosine)
        a, b = q[a], m[b]
        real = (data["key"][a] != data["key"][b]) & (data["size"][a] == data["size"][b])
        a, b = a[real], b[real]
        gained = np.bincount(a, data["copies"][b], minlength=len(rows))
        # Where the other vector does not visit this one's cell, it learns of the link here.
        unseen = ~(visits[b] == data["cell"][a][:, None]).any(1)
        gained += np.bincount(b[unseen], data["copies"][a[unseen]], minlength=len(rows))
        root = np.arange(len(rows))
        while len(a):
            least = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == root).all():
                break
            root = new
        touched = np.unique(np.concatenate((a, b)))
        return pa.table(
            {
                "key": pa.array(data["key"][touched]),
                "links": pa.array(gained[touched].astype(np.int64)),
                "low": pa.array([low[i] for i in touched], pa.int64()),
                "root": pa.array(data["key"][root[touched]]),
                "root_low": pa.array([low[i] for i in root[touched]], pa.int64()),
            }
        )

    return of_block


def linked_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    target_recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    fit_rows: int = 10_000,
) -> DataFrame:
    """(vec_id, n_links, component_id): how many other vectors each one links with, and the smallest id reachable.

    Vectors link at a cosine of at least ``least_cosine``.  A vector that is null, empty, zero or holds null or
    non-finite components links with nothing, and vectors of different lengths do not link; each row counts as a
    vector, also one that repeats an id or has none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = rows.filter(sound).groupBy("embedding").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
    classes = classes.select("*", F.monotonically_increasing_id().alias("key"), F.size("embedding").alias("size")).checkpoint()
    count, width = classes.agg(F.count("*"), F.max("size")).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    # Forty vectors for each codeword, and ``fit_rows`` at least.
    sampled = classes.filter(hashed_share(F.col("embedding"), max(fit_rows, 40 * codewords(count)), count)).select("embedding").orderBy(F.xxhash64("embedding")).toArrow().column(0).combine_chunks()
    sample = unit_rows(sampled, width)
    index = fit_index(sample, count, least_cosine, target_recall)
    index.visits = max(index.visits, real_visits(classes, sample[:: max(1, len(sample) // 1000)], index, target_recall, least_cosine))
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<int>")
    def visited(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cells = nearest_cells(unit_rows(batch, shared.value.width), shared.value).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)), pa.array(cells.ravel()))

    placed = classes.withColumn("visits", visited("embedding")).withColumn("cell", F.get("visits", F.lit(0))).checkpoint()
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    members = placed.groupBy("cell").agg(F.count("*").alias("members"))
    askers = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count("*").alias("askers"))
    # One row for each cell of the grid, whose size is bounded by the codebooks'.
    grid = members.join(askers, "cell").select(F.col("cell").alias("at"), blocks("members").alias("member_blocks"), blocks("askers").alias("asker_blocks")).checkpoint()
    salt = F.xxhash64("key")
    sides = []
    for asks in (False, True):
        side = placed.withColumns({"at": F.explode("visits") if asks else F.col("cell"), "asks": F.lit(asks)}).join(F.broadcast(grid), "at")
        own, other = ("asker_blocks", "member_blocks") if asks else ("member_blocks", "asker_blocks")
        side = side.withColumns({"own": F.pmod(salt, own).cast("int"), "other": F.explode(F.sequence(F.lit(0), F.col(other) - 1))})
        ends = ("other", "own") if asks else ("own", "other")
        sides.append(side.select("at", F.col(ends[0]).alias("member_block"), F.col(ends[1]).alias("asker_block"), "asks", "key", "low", "copies", "size", "cell", "visits", "embedding"))
    found = sides[0].unionByName(sides[1]).groupBy("at", "member_block", "asker_block").applyInArrow(_compare(least_cosine, width), _FOUND).checkpoint()
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    edges = found.filter("key != root").select(node(F.col("low"), F.col("key")).alias("u"), node(F.col("root_low"), F.col("root")).alias("v"))
    groups = smallest_nodes(edges).select(F.col("node.key").alias("key"), F.col("component.low").alias("reached"), F.lit(True).alias("linked"))
    known = (
        classes.join(links, "key", "left")
        .join(groups, "key", "left")
        .select(
            F.col("embedding").alias("like"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.when(F.col("linked"), F.col("reached")).otherwise(F.col("low")).alias("reached"),
            F.lit(True).alias("sound"),
        )
        .checkpoint()
    )
    return rows.join(known, F.col("embedding") == F.col("like"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.when(F.col("sound"), F.col("reached")).otherwise(F.col("vec_id")).alias("component_id")
    )
