"""Benchmark decontamination with suffix arrays over the training texts.

Every task builds suffix arrays over the words of its own documents and binary-searches all suffixes of the
benchmark items in them, which yields each suffix's longest verbatim match and the places where it stands.  A
document is judged by the words that lie inside shared windows of consecutive words.

Only runs of words that the benchmark knows, and that are long enough to hold a window, can match; the arrays cover
exactly those, so their size follows the suspicious text rather than the corpus.  No document leaves its row: there
is no shuffle, and a lost executor only repeats its own rows.  Benchmark items go to the tasks in blocks of bounded
size, one pass over the rows for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import split_words

#: Text searched through one suffix array, unless a single document is longer.
SHARD_BYTES = 4 << 20

MATCHES = "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>, longest array<struct<item:string,at:int,words:int>>"


@dataclass
class BenchmarkBlock:
    """Benchmark items as word numbers: ``words`` holds all items, each ended by a 0."""

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray  # of all suffixes
    item: np.ndarray  # of each suffix
    window: np.ndarray  # words in a window of each suffix's item; 0 where no window starts
    names: list[str]
    shortest: int


def benchmark_block(items: list[tuple[str, bytes]], window_words: int) -> BenchmarkBlock:
    numbers: dict[bytes, int] = {}
    flat, starts, owner, window, names, shortest = [], [], [], [], [], window_words
    for name, text in items:
        words = split_words(text)
        if not words:
            continue
        size = min(window_words, len(words))
        shortest = min(shortest, size)
        for k in range(len(words)):
            starts.append(len(flat) + k)
            owner.append(len(names))
            window.append(size if k + size <= len(words) else 0)
        flat += [numbers.setdefault(w, len(numbers) + 1) for w in words] + [0]
        names.append(name)
    return BenchmarkBlock(numbers, np.array(flat or [0], np.int64), np.array(starts, np.int64), np.array(owner, np.int64), np.array(window, np.int64), names, shortest)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``words`` in lexicographic order, by prefix doubling."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    span, order = 1, np.argsort(rank, kind="stable")
    while len(words) and rank.max() + 1 < len(words):
        second = np.zeros(len(words), np.int64)
        second[:-span] = rank[span:] + 1
        order = np.lexsort((second, rank))
        new = (rank[order][1:] != rank[order][:-1]) | (second[order][1:] != second[order][:-1])
        rank[order] = np.concatenate(([0], np.cumsum(new)))
        span *= 2
        if span >= len(words):
            break
    return order


def search(words: np.ndarray, order: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search every benchmark suffix in a suffix array.

    Returns, per suffix, the words of its longest match, one place where that match stands, and the range of the
    array whose suffixes start with the suffix's window (empty where none does).  The range of each suffix narrows
    by one word at a time, all suffixes together.
    """
    n = len(block.starts)
    low, high = np.zeros(n, np.int64), np.full(n, len(order))
    length, place, first, last = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
    padded = np.append(words, 0)
    active, depth = np.arange(n), 0
    while len(active):
        want = block.words[block.starts[active] + depth]
        active, want = active[want > 0], want[want > 0]
        ends = []
        for side in ("left", "right"):
            a, b = low[active].copy(), high[active].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                there = padded[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words))]
                right = open_ & ((there < want) if side == "left" else (there <= want))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            ends.append(a)
        found = ends[0] < ends[1]
        active = active[found]
        low[active], high[active] = ends[0][found], ends[1][found]
        depth += 1
        length[active], place[active] = depth, order[low[active]] if len(active) else 0
        full = active[block.window[active] == depth]
        first[full], last[full] = low[full], high[full]
    return length, place, first, last


def _shared(documents: list[bytes | None], block: BenchmarkBlock) -> list[tuple[int, list, list, list]]:
    """(words, hit stretches, items with shared windows, longest matches) of each document."""
    runs, owners, offsets, counts = [], [], [], []
    number = block.numbers.get
    for d, text in enumerate(documents):
        words = split_words(text)
        counts.append(len(words))
        ids = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
        unknown = np.concatenate(([-1], np.flatnonzero(ids == 0), [len(ids)]))
        for k in np.flatnonzero(np.diff(unknown) > block.shortest):
            a, b = unknown[k] + 1, unknown[k + 1]
            runs.append(np.append(ids[a:b], 0))
            owners.append(d)
            offsets.append(a)
    results = [(n, [], [], []) for n in counts]
    if not runs:
        return results
    words = np.concatenate(runs)
    sizes = np.array([len(r) for r in runs])
    begins = np.cumsum(sizes) - sizes
    run_of = np.repeat(np.arange(len(runs)), sizes)
    order = suffix_array(words)
    length, place, first, last = search(words, order, block)
    # Equal windows, of however many items, have the same range of places, which is looked at once.
    found = np.flatnonzero(last > first)
    ranges, range_of = np.unique(np.stack([first[found], last[found], block.window[found]], axis=1), axis=0, return_inverse=True)
    spread = ranges[:, 1] - ranges[:, 0]
    source = np.repeat(np.arange(len(ranges)), spread)
    within = np.arange(len(source)) - np.repeat(np.cumsum(spread) - spread, spread)
    at = order[ranges[source, 0] + within]
    owners, offsets = np.array(owners), np.array(offsets)
    document, start = owners[run_of[at]], offsets[run_of[at]] + at - begins[run_of[at]]
    hits = np.unique(np.stack([document, start, start + ranges[source, 2]], axis=1), axis=0)
    for d, a, b in hits.tolist():
        stretches = results[d][1]
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = max(b, stretches[-1][1])
        else:
            stretches.append([a, b])
    names: list[set[str]] = [set() for _ in ranges]
    for r, i in zip(range_of.ravel().tolist(), block.item[found].tolist()):
        names[r].add(block.names[i])
    held: dict[int, set[str]] = {}
    for d, r in np.unique(np.stack([document, source], axis=1), axis=0).tolist():
        held.setdefault(d, set()).update(names[r])
    for d, items in held.items():
        results[d][2].extend(items)
    best = np.lexsort((-length, block.item))
    for k in best[np.unique(block.item[best], return_index=True)[1]]:
        if length[k] >= block.shortest:
            run = run_of[place[k]]
            results[owners[run]][3].append((block.names[block.item[k]], int(offsets[run] + place[k] - begins[run]), int(length[k])))
    return results


def _merge(old: dict | None, new: tuple) -> dict:
    """One document's matches with an earlier block and with this one."""
    count, hits, items, longest = new
    hits = sorted([[h["start"], h["end"]] for h in old["hits"]] + hits) if old else hits
    joined: list[list[int]] = []
    for a, b in hits:
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    return {
        "n_words": count,
        "hits": [{"start": a, "end": b} for a, b in joined],
        "items": sorted({*items, *(old["items"] if old else [])}),
        "longest": (old["longest"] if old else []) + [{"item": i, "at": at, "words": n} for i, at, n in longest],
    }


def _shards(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    begin, shard, size = 0, [], 0
    for k, text in enumerate(texts):
        shard.append(text.as_py())
        size += len(shard[-1] or b"")
        if size >= SHARD_BYTES or k == len(texts) - 1:
            yield begin, shard
            begin, shard, size = k + 1, [], 0


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text, fetched one partition at a time."""
    block, size, empty = [], 0, True
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.col(text_column).cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        block.append((row["id"], bytes(row["text"] or b"")))
        size += len(block[-1][1])
        if size >= block_bytes:
            yield block
            block, size, empty = [], 0, False
    if block or empty:
        yield block


def matches(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", window_words: int = 13, block_bytes: int = 16 << 20) -> Column:
    """A struct of what a text shares with the benchmark: ``n_words``; ``hits``, the stretches of words inside shared
    windows; ``items`` that have such a window; ``longest``, the longest verbatim match of an item in the text's
    shard of the corpus, with its place.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item.  A null or empty text has no
    words; an item without words matches nothing; an item without an id is named by the empty string, and rows that
    repeat an id count as one item.
    """
    found: Column | None = None
    for items in benchmark_blocks(benchmark, id_column, text_column, block_bytes):
        shared = benchmark.sparkSession.sparkContext.broadcast(benchmark_block(items, window_words))
        found = _matcher(shared)(text.cast("binary"), found if found is not None else F.lit(None).cast(f"struct<{_struct(MATCHES)}>"))
    return found


def _struct(schema: str) -> str:
    return ", ".join(field.replace(" ", ":", 1) for field in schema.split(", "))


def _matcher(shared):
    @F.arrow_udf(MATCHES)
    def of_batch(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = []
            for begin, shard in _shards(texts):
                for k, new in enumerate(_shared(shard, shared.value)):
                    rows.append(_merge(earlier[begin + k].as_py(), new))
            yield pa.array(rows, _ARROW)

    return of_batch


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
        ("longest", pa.list_(pa.struct([("item", pa.string()), ("at", pa.int32()), ("words", pa.int32())]))),
    ]
)


def hit_words(found: Column) -> Column:
    """Words of a text inside shared windows."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])


def contaminated(found: Column, share: float = 0.05) -> Column:
    """Whether at least ``share`` of a text's words, and at least one, lie inside shared windows."""
    return (hit_words(found) > 0) & F.coalesce(F.try_divide(hit_words(found), found["n_words"]) >= share, F.lit(False))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", share: float = 0.05, **options) -> DataFrame:
    """``docs``, all columns as they are, without the documents that :func:`contaminated` rejects."""
    return docs.filter(~contaminated(matches(F.col(text_column), benchmark, **options), share))
