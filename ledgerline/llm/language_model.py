"""Scoring texts with a hashed maximum-entropy language model.

The probability of a token is a product of four factors: that of a group of classes, of the class within its group, of
one of sixteen parts of the class, and of the token within that part.

* The first three are predicted from context by maximum-entropy models, softmaxes over weights of hashed features: the
  previous word, the previous two together, and the words two and three places back on their own (skip features).  Each
  group and each class has weights of its own.  Three softmaxes of sixteen outcomes tell over a thousand parts apart.
* Within a part, tokens have the weights that fit their training counts plus one, with one more outcome for all tokens
  never seen.

Frequent words are classes of their own; the others are classed by their endings, which carries language and word form
and needs no table of the vocabulary.  Token counts cover the whole training part of the corpus and stay distributed:
tasks know the most frequent words, the counts of all others are joined.

Training is one pass of local gradient updates over every training text in every task, starting from the frequencies;
the tasks' weights are then averaged, each feature's by how often a task has seen it.  The table of weights grows with
the cube root of the training tokens, so that it still fits every task's memory at any size of corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.groups import hashed_share

#: The token that ends every text; words are never empty.
END = b""
#: Text handled at once by a task, unless a single document is longer.
SHARD_BYTES = 2 << 20
#: Text whose words are counted at once; counts of larger pieces repeat fewer words.
COUNTED_BYTES = 32 << 20
STEP_TOKENS = 4096
#: Tokens that a training task learns from, at least, where the corpus is large.
TASK_TOKENS = 20_000_000
#: Parts in which weights travel.
PARTS = 128
#: Outcomes of a softmax, and parts of a class.
WIDTH = 16


@dataclass
class Vocabulary:
    """What every task knows of the corpus: sizes are bounded by the model's settings, not by the corpus."""

    number: dict[bytes, int]  # the most frequent tokens, END first
    counts: np.ndarray  # of those tokens
    singles: int  # the first so many tokens are classes of their own
    endings: dict[bytes, int]  # the class of a frequent ending
    shared: int  # classes for all other endings
    tokens: int = 0
    distinct: int = 0
    known_parts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # of the most frequent tokens
    part_tokens: np.ndarray = field(default_factory=lambda: np.zeros(0))
    part_distinct: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def classes(self) -> int:
        return self.singles + len(self.endings) + self.shared

    def class_of(self, word: bytes) -> int:
        n = self.number.get(word, self.singles)
        return n if n < self.singles else self.class_of_ending(word[-3:])

    def class_of_ending(self, ending: bytes) -> int:
        found = self.endings.get(ending)
        return self.classes - 1 - crc32(ending) % self.shared if found is None else found

    def part_of(self, word: bytes) -> int:
        """The word's part, numbered through all classes; a word that is a class of its own has no others."""
        of = self.class_of(word)
        return of * WIDTH + (crc32(word) % WIDTH if of >= self.singles else 0)

    @cached_property
    def words(self) -> pa.Array:
        """The most frequent tokens by number."""
        return pa.array(list(self.number), pa.binary())

    def parts_of_unknown(self, words: pa.Array) -> np.ndarray:
        """:meth:`part_of` for words that are not among the most frequent, many at once."""
        endings = pc.binary_slice(words, -3).dictionary_encode()
        classes = np.array([self.class_of_ending(e) for e in _listed(endings.dictionary)], np.int64)
        return classes[endings.indices.to_numpy()] * WIDTH + np.fromiter(map(crc32, _listed(words)), np.int64, len(words)) % WIDTH

    @property
    def group_size(self) -> int:
        return math.isqrt(self.classes - 1) + 1

    def steps(self, parts: np.ndarray) -> Iterator[tuple[slice | np.ndarray, np.ndarray, np.ndarray]]:
        """The softmaxes that lead to each part: the tokens concerned, the softmax of each, and its outcome."""
        classes, everyone = parts // WIDTH, slice(None)
        groups = classes // self.group_size
        yield everyone, np.zeros(len(parts), np.int64), groups
        yield everyone, 1 + groups, classes % self.group_size
        formed = np.flatnonzero(classes >= self.singles)
        yield formed, 1 + WIDTH + classes[formed], parts[formed] % WIDTH

    def priors(self) -> np.ndarray:
        """The log frequency of each outcome of each softmax; outcomes that don't exist have next to none."""
        totals = np.zeros((1 + WIDTH + self.classes, WIDTH))
        parts = np.arange(self.classes * WIDTH)
        exists = (parts // WIDTH >= self.singles) | (parts % WIDTH == 0)
        for tokens, softmax, outcome in self.steps(parts[exists]):
            np.add.at(totals, (softmax, outcome), self.part_tokens[exists][tokens] + 1)
        return np.log(np.maximum(totals, 1e-12) / np.maximum(totals.sum(1, keepdims=True), 1e-12)).astype(np.float32)


def split_tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def split_texts(texts: pa.Array) -> pa.ListArray:
    """:func:`split_tokens` of every text of a binary array."""
    # Bytes that are no UTF-8 are kept as they are.
    raw = pc.cast(texts.fill_null(b""), options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))
    words = pc.ascii_trim_whitespace(pc.ascii_lower(raw))
    # Space at the end of a text splits off an empty word, the end token; an empty text is that token already.
    ended = pc.if_else(pc.equal(words, ""), words, pc.binary_join_element_wise(words, "", " "))
    return pc.ascii_split_whitespace(ended).cast(pa.list_(pa.binary()))


def _shards(texts: pa.Array, size: int = SHARD_BYTES) -> Iterator[pa.ListArray]:
    """The tokens of all texts, of at least ``size`` bytes of text at a time but for the last."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    begin, before = 0, 0
    while begin < len(texts):
        end = min(int(np.searchsorted(ends, before + size)) + 1, len(texts))
        yield split_texts(texts.slice(begin, end - begin))
        begin, before = end, ends[end - 1]


def _listed(words: pa.Array) -> list[bytes]:
    return words.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, n) over the binary column ``text``, summed within tasks before the shuffle."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents in _shards(batch.column(0), COUNTED_BYTES):
                words, counts = documents.flatten().value_counts().flatten()
                yield pa.RecordBatch.from_arrays([words, counts], names=["word", "n"])

    return texts.select("text").mapInArrow(of_partition, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, wanted: int) -> list[tuple[bytes, int]]:
    """The ``wanted`` most frequent words, about, with their counts, most frequent first.

    A histogram of the counts tells from which count on a word is frequent enough, so only those words leave their
    tasks; of the words at that count, a hash picks as many as there is room for.
    """
    level = F.floor(F.log2("n") * 64)
    words = counts.filter(F.length("word") > 0)
    chosen, room = F.lit(False), wanted
    for at, n in sorted(map(tuple, words.groupBy(level).agg(F.count("*")).collect()), reverse=True):
        if room <= 0:
            break
        chosen, room = (level > at) | ((level == at) & hashed_share(F.col("word"), room, n)), room - n
    found = [(bytes(r["word"]), r["n"]) for r in words.filter(chosen).collect()]
    return sorted(found, key=lambda word: (-word[1], word[0]))


def fit_vocabulary(counts: DataFrame, known: int = 100_000, singles: int = 40, endings: int = 48, shared: int = 8) -> Vocabulary:
    """The most frequent words and endings, and the totals of all classes over the whole table of counts."""
    top = frequent_words(counts, known)
    ends = counts.filter(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    words = [END, *(w for w, _ in top)]
    singles = min(singles, len(words))
    ending = F.substring("word", -3, 3)
    rest = counts.filter(~F.col("word").isin(words[:singles]))
    frequent = [bytes(r["ending"]) for r in rest.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(endings).collect()]
    out = Vocabulary({w: i for i, w in enumerate(words)}, np.array([ends, *(n for _, n in top)], np.int64), singles, {e: singles + i for i, e in enumerate(frequent)}, shared)
    out.known_parts = np.array([out.part_of(w) for w in words], np.int64)
    table = counts.sparkSession.sparkContext.broadcast(out)

    @F.arrow_udf("int")
    def word_part(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([table.value.part_of(w.as_py()) for w in batch], pa.int32())

    totals = np.zeros((2, out.classes * WIDTH))
    for row in counts.groupBy(word_part("word").alias("part")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[:, row["part"]] = row["n"], row["v"]
    out.part_tokens, out.part_distinct = totals
    out.tokens, out.distinct = int(totals[0].sum()), int(totals[1].sum())
    return out


@dataclass
class Encoded:
    """The tokens of some texts in a row."""

    numbers: np.ndarray  # place among the known tokens, -1 for others
    parts: np.ndarray
    features: np.ndarray  # (tokens, 4) mixed, not yet tied to a softmax
    document: np.ndarray
    unknown: pa.DictionaryArray  # the words whose number is -1


def encode(documents: pa.ListArray | list[list[bytes]], table: Vocabulary) -> Encoded:
    documents = documents if isinstance(documents, pa.ListArray) else pa.array(documents, pa.list_(pa.binary()))
    lengths, words = documents.value_lengths().to_numpy(), documents.flatten()
    numbers = pc.index_in(words, value_set=table.words).fill_null(-1).to_numpy().astype(np.int64)
    parts = table.known_parts[numbers]
    formed = np.flatnonzero(numbers < 0)
    unknown = words.take(pa.array(formed)).dictionary_encode()
    parts[formed] = table.parts_of_unknown(unknown.dictionary)[unknown.indices.to_numpy()]
    seen = np.where(numbers < 0, len(table.number) + 1 + parts, numbers + 1)  # 0: before the text
    begins = np.cumsum(lengths) - lengths
    back = np.zeros((3, len(words)), np.int64)
    for k in range(3):
        back[k, k + 1 :] = seen[: max(len(seen) - k - 1, 0)]
        for skipped in range(k + 1):  # the words before are another text's
            back[k, (begins + skipped)[lengths > skipped]] = 0
    features = np.stack([back[0] * 4 + 1, (back[0] * 1_000_003 + back[1]) * 4 + 2, back[1] * 4 + 3, back[2] * 4 + 4], axis=1)
    return Encoded(numbers, parts, features, np.repeat(np.arange(len(documents)), lengths), unknown)


def rare_words(data: Encoded, documents: int) -> pa.ListArray:
    """For each document its words that have no number, each once with the times it occurs."""
    distinct = max(len(data.unknown.dictionary), 1)
    found, times = np.unique(data.document[data.numbers < 0] * distinct + data.unknown.indices.to_numpy(), return_counts=True)
    owners, words = found // distinct, data.unknown.dictionary.take(pa.array(found % distinct))
    words = pa.StructArray.from_arrays([words, pa.array(times, pa.int64())], fields=list(_RARE))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(documents + 1)), pa.int32()), words)


def weight_rows(features: np.ndarray, softmax: np.ndarray, size: int) -> np.ndarray:
    """Where the weights of each token's features for its softmax lie in a table of ``size`` rows, a power of two."""
    mixed = (features + softmax[:, None] * 0x2545F4914F6CDD1D) * 0x9E3779B97F4A7C1
    return (mixed >> 24) & (size - 1)


def outcome_scores(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The score of each outcome, the log of its share before they are made to sum to one."""
    scores = bias + np.take(weights, rows[:, 0], axis=0)
    more = np.empty((len(rows), WIDTH), weights.dtype)
    for k in range(1, rows.shape[1]):
        scores += np.take(weights, rows[:, k], axis=0, out=more, mode="clip")  # all rows exist; this mode fills in place
    return np.clip(scores, -60, 60, out=scores)


def log_chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    """The log-probability of each row's outcome."""
    scores = outcome_scores(weights, bias, rows)
    return scores[np.arange(len(outcomes)), outcomes] - np.log(np.exp(scores) @ np.ones(WIDTH, np.float32))


def update(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, rows: np.ndarray, outcomes: np.ndarray, rate: float) -> None:
    """One gradient step on the likelihood of ``outcomes``; a feature slows down as it is seen more often.

    Rows that tokens share are brought together by sorting, so that each is changed once.
    """
    if not len(rows):
        return
    slope = np.exp(outcome_scores(weights, bias, rows))
    slope /= (slope @ np.ones(WIDTH, np.float32))[:, None]
    slope[np.arange(len(outcomes)), outcomes] -= 1
    bits = len(rows).bit_length()
    keys = np.sort(((rows << bits) | np.arange(len(rows))[:, None]).ravel())  # sorting plain numbers is faster than argsort
    flat, owner = keys >> bits, keys & ((1 << bits) - 1)
    starts = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    changed, sizes = flat[starts], np.diff(np.append(starts, len(flat)))
    often = np.take(seen, changed) + sizes.astype(np.float32)
    seen[changed] = often
    total = np.take(slope, owner[starts], axis=0)
    several = sizes > 1
    if several.any():
        shared = np.take(slope, owner[np.repeat(several, sizes)], axis=0)
        begins = np.cumsum(sizes[several]) - sizes[several]
        sums = np.add.reduceat(shared.view(np.complex64), begins, axis=0)  # two sums at a time
        _whole_rows(total)[several] = _whole_rows(sums.view(np.float32))
    total *= (np.float32(rate) / np.sqrt(often + np.float32(1)))[:, None]
    _whole_rows(weights)[changed] = _whole_rows(np.subtract(np.take(weights, changed, axis=0), total, out=total))


def _whole_rows(table: np.ndarray) -> np.ndarray:
    """The same memory with one item for each row, which is written in one piece."""
    return table.view(f"V{table.itemsize * table.shape[1]}").ravel()


def table_size(tokens: int) -> int:
    """Rows of the weight table: a power of two near 256 times the cube root of the training tokens, 8192 at least."""
    return 1 << max(13, round(math.log2(256 * max(tokens, 1) ** (1 / 3))))


def train(texts: DataFrame, table, size: int, rate: float = 0.15) -> np.ndarray:
    """Feature weights after one pass over the binary column ``text``; ``table`` is the broadcast vocabulary."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = table.value
        weights, seen, bias = np.zeros((size, WIDTH), np.float32), np.zeros(size, np.float32), known.priors()
        for batch in batches:
            for documents in _shards(batch.column(0)):
                data = encode(documents, known)
                for at in range(0, len(data.parts), STEP_TOKENS):
                    features = data.features[at : at + STEP_TOKENS]
                    for tokens, softmax, outcomes in known.steps(data.parts[at : at + STEP_TOKENS]):
                        update(weights, seen, np.take(bias, softmax, axis=0), weight_rows(features[tokens], softmax, size), outcomes, rate)
        if seen.any():
            sums = np.hstack([weights * seen[:, None], seen[:, None]])
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "sums": pa.array([b.tobytes() for b in np.array_split(sums, PARTS)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(*(c.to_pylist() for c in batch.columns)):
                held[part] = held.get(part, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
        for part, sums in held.items():
            rows = sums.reshape(-1, WIDTH + 1)
            mean = rows[:, :WIDTH] / np.maximum(rows[:, WIDTH:], 1)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    # Every task sends a whole table, so small ones are put together where there are many more than cores.
    inputs = texts.select("text")
    enough = max(4 * texts.sparkSession.sparkContext.defaultParallelism, table.value.tokens // TASK_TOKENS)
    if inputs.rdd.getNumPartitions() > 2 * enough:
        inputs = inputs.coalesce(enough)
    schema = "part int, sums binary"
    parts = {r["part"]: bytes(r["sums"]) for r in inputs.mapInArrow(local, schema).repartition("part").mapInArrow(add, schema).collect()}
    if not parts:
        return np.zeros((size, WIDTH), np.float32)
    return np.frombuffer(b"".join(parts[p] for p in range(PARTS)), np.float32).reshape(size, WIDTH)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from the rows where ``training`` holds and scores all of them.  ``score`` is the log10
    probability of the whole text, ``base_score`` that of a unigram model with add-one smoothing, ``n_known`` the
    tokens seen in training and ``train_tokens`` their number there.  A null text counts as empty: one end token.
    Rows that repeat an id are scored one by one, texts of any length whole, and other columns are ignored.  An empty
    table gives no rows; without training rows all tokens are unknown and equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.filter("training")
    counts = count_tokens(learned).checkpoint()
    table = spark.sparkContext.broadcast(fit_vocabulary(counts))
    weights = spark.sparkContext.broadcast(train(learned, table, table_size(table.value.tokens), **settings))

    @F.arrow_udf("n_tokens bigint, n_known bigint, base double, score double, rare array<struct<word:binary,times:bigint>>")
    def known_part(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, bias = table.value, table.value.priors()
        room = np.log10(known.part_tokens + known.part_distinct + 1)
        gain = np.log10(known.counts + 1)
        for batch in batches:
            out = [pa.array([], _PART)]
            for documents in _shards(batch):
                data = encode(documents, known)
                chance = np.zeros(len(data.parts))
                for at in range(0, len(chance), STEP_TOKENS):
                    part, features = chance[at : at + STEP_TOKENS], data.features[at : at + STEP_TOKENS]
                    for tokens, softmax, outcomes in known.steps(data.parts[at : at + STEP_TOKENS]):
                        part[tokens] += log_chances(weights.value, np.take(bias, softmax, axis=0), weight_rows(features[tokens], softmax, len(weights.value)), outcomes)
                counted = np.where(data.numbers >= 0, gain[data.numbers], 0.0)
                base = np.bincount(data.document, counted, len(documents))
                within = np.where(data.parts < known.singles * WIDTH, 0.0, counted - room[data.parts])
                score = np.bincount(data.document, chance / np.log(10) + within, len(documents))
                seen = np.bincount(data.document, (data.numbers >= 0) & (known.counts[data.numbers] > 0), len(documents))
                columns = [np.bincount(data.document, minlength=len(documents)), seen.astype(np.int64), base, score]
                out.append(pa.StructArray.from_arrays([*map(pa.array, columns), rare_words(data, len(documents))], fields=list(_PART)))
            yield pa.concat_arrays(out)

    parts = rows.select("doc_id", "training", known_part("text").alias("part")).select("doc_id", "training", "part.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    rare = parts.select("row", F.inline("rare")).join(counts, "word")
    sums = rare.groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    size = float(np.log10(table.value.tokens + table.value.distinct + 1))
    more = F.coalesce("more", F.lit(0.0))
    return parts.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(table.value.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


_RARE = pa.struct([("word", pa.binary()), ("times", pa.int64())])
_PART = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("base", pa.float64()),
        ("score", pa.float64()),
        ("rare", pa.list_(_RARE)),
    ]
)
