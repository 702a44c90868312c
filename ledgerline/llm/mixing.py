"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target number of words.  A document is taken a whole number of times plus, with the probability
that is left over, once more.  The cube method draws these extra copies so that the words and the number of documents
taken come out as expected rather than by luck: it keeps moving the probabilities of a few documents at a time along
directions that change neither total (the null space of the constraints) until all but a handful are 0 or 1.

The movement runs in shards of a few thousand documents, then in ever fewer shards over what the last ones leave, at
most two documents of each source; what remains at the end is at most two small documents of a source, whose landing
ignores the constraints.  Shards, order and random numbers follow from the documents' content alone, so reruns agree
on any cluster, and a source that holds most documents is spread over many shards.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents in a shard, about.
SHARD_ROWS = 2_000

Unit = tuple[float, int, object]  # probability, size, whatever identifies the document


def text_size(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().split()) if t.is_valid else 0 for t in texts], pa.int64())

    return of_batch(text.cast("binary"))


def reshare(sizes: Sequence[int], weights: Sequence[float], total_share: float = 1.5, most_copies: float = 2.0) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total_share`` of all sizes, none above ``most_copies``
    times its source's size: what a source cannot take goes to the others by their weights."""
    targets = [0.0] * len(sizes)
    rest, free = total_share * sum(sizes), list(range(len(sizes)))
    while free:
        shared = sum(weights[i] for i in free)
        full = [i for i in free if rest * weights[i] / shared >= most_copies * sizes[i]]
        if not full:
            for i in free:
                targets[i] = rest * weights[i] / shared
            break
        for i in full:
            targets[i] = most_copies * sizes[i]
            rest -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def flight(units: Iterator[Unit], rng: random.Random) -> Iterator[Unit]:
    """Move probabilities until at most two lie strictly between 0 and 1, keeping their sum and the expected size.

    Three open documents span one direction that keeps both totals; moving along it, either way, settles one of them.
    Settled documents come out at once, the open ones at the end.
    """
    open_: list[list] = []
    for unit in units:
        if not 0 < unit[0] < 1:
            yield unit
            continue
        open_.append(list(unit))
        if len(open_) < 3:
            continue
        a, b, c = (u[1] for u in open_)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        reach = [min((1 - u[0] if s * w > 0 else u[0]) / abs(w) for u, w in zip(open_, way) if w) for s in (1, -1)]
        step = reach[0] if rng.random() * (reach[0] + reach[1]) < reach[1] else -reach[1]
        for u, w in zip(open_, way):
            u[0] = min(1.0, max(0.0, u[0] + step * w))
            if u[0] < 1e-9 or u[0] > 1 - 1e-9:
                u[0] = float(round(u[0]))
        for u in open_:
            if u[0] in (0.0, 1.0):
                yield tuple(u)
        open_ = [u for u in open_ if u[0] not in (0.0, 1.0)]
    yield from map(tuple, open_)


def land(units: Sequence[Unit], rng: random.Random) -> Iterator[Unit]:
    """Settle the last documents of a source by chance, one after the other; what one gains in expected size the next gives up."""
    owed = 0.0
    for chance, size, mark in units:
        if 0 < chance < 1:
            now = min(1.0, max(0.0, chance + (owed / size if size else 0.0)))
            taken = float(rng.random() < now)
            owed += (chance - taken) * size
            chance = taken
        yield chance, size, mark


def _fly(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """A flight in each shard and source, largest documents first, so that small ones are left; with one shard they land."""
    shard = F.pmod("key", F.lit(shards))
    placed = units.withColumn("shard", shard).repartition("shard", "source").sortWithinPartitions("shard", "source", F.desc("size"), "key")

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema: list[pa.Schema] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                schema[:] = [batch.schema]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def moved() -> Iterator[tuple]:
            for (part, source), group in groupby(rows(), key=lambda row: (row[-1], row[1])):
                rng = random.Random(f"{seed} {shards} {part} {source}")
                settled = flight(((row[4], row[2], row) for row in group), rng)
                for chance, _, row in land(list(settled), rng) if shards == 1 else settled:
                    yield *row[:4], chance, part

        for block in batched(moved(), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema[0])], schema=schema[0])

    return placed.mapInArrow(of_partition, placed.schema).drop("shard")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    most_copies: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """(id, source, size, key, source_size, target, copies): how often the mix takes each document.

    Sources in code-point order, null last, get ``weights`` in turn, starting over when they run out.  A document's
    size is its number of words; a null or empty text has none, and its source may be without words altogether
    (target 0).  ``key`` is a hash of id, source and text; rows that agree in all three are drawn separately.
    """
    read = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), text_size(F.col(text_column)).alias("size"), document_key(docs, id_column, text_column, source_column).alias("key")).checkpoint()
    totals = read.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = reshare(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share, most_copies)
    table = docs.sparkSession.createDataFrame(
        [(r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0) for r, t in zip(totals, targets)], "of string, source_size bigint, target double, ratio double"
    )
    known = table.withColumn("whole", F.floor("ratio"))
    units = read.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of"))).select("id", "source", "size", "key", (F.col("ratio") - F.col("whole")).alias("extra"))
    shards, settled = max(1, sum(r["rows"] for r in totals) // SHARD_ROWS), []
    is_open = (F.col("extra") > 0) & (F.col("extra") < 1)
    while shards > 1:
        moved = _fly(units, shards, seed).checkpoint()
        settled.append(moved.filter(~is_open))
        units, shards = moved.filter(is_open), shards // (SHARD_ROWS // 2)
    drawn = _fly(units, 1, seed)
    for part in settled:
        drawn = drawn.unionByName(part)
    return drawn.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "key", "source_size", "target", (F.col("whole") + F.col("extra")).cast("int").alias("copies")
    )


def document_key(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> Column:
    """A hash of a document's id, source and text, nulls told from empty strings."""
    return F.xxhash64(docs[id_column], docs[source_column], docs[text_column], docs[text_column].isNull(), docs[source_column].isNull())


def take_mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """``docs``, all columns as they are, each row as often as :func:`mix` takes it."""
    drawn = mix(docs, id_column=id_column, text_column=text_column, source_column=source_column, **options)
    wanted = drawn.groupBy("key").agg(F.sum("copies").cast("int").alias("copies"), F.count("*").alias("rows")).filter("copies > 0").checkpoint()
    whole = docs.select(F.struct("*").alias("doc"), document_key(docs, id_column, text_column, source_column).alias("key"))
    single = whole.join(wanted.filter("rows = 1"), "key").select("doc", "copies")
    # Rows that repeat a key are alike: one of them stands for all their copies.
    several = whole.join(wanted.filter("rows > 1"), "key").groupBy("key").agg(F.first("doc").alias("doc"), F.max("copies").alias("copies")).select("doc", "copies")
    return single.unionByName(several).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
