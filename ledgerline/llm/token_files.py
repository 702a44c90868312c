"""Token ids in ORC files, in document order.

Texts are encoded inside Spark tasks and written as ORC: integer columns are run-length encoded, every stripe can be
read on its own, and row indexes and Bloom filters on the document id let a reader skip stripes and rows it does not
ask for.  Files hold consecutive ranges of ids, so a range of documents touches few files.

A row knows its file's number and where its tokens start within that file; the start within the whole corpus follows
from the files' token totals, one number per file.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words whose ids a Python worker remembers; those not met for longest go first.
REMEMBERED_WORDS = 500_000
#: Text encoded at once, unless a single document is longer.
BLOCK_BYTES = 8 << 20


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space, remembering words.

    Trailing punctuation is a piece of its own to such tokenizers, so a new word is encoded without it; and where the
    vocabulary marks the ends of words, many new words are encoded in one go and told apart by those marks.  Where the
    tokenizer ignores case, words that differ in the case of A-Z alone are one word.  Words and their ids are kept in
    Arrow arrays, which take a small part of the memory of as many Python objects.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = pa.array([], pa.string())
        self.word_ids = _lists([], np.array([], np.int32))
        definition = json.loads(tokenizer_json)
        suffix = definition["model"].get("end_of_word_suffix")
        normalizer = definition.get("normalizer") or {}
        self.lowers = any(step["type"] == "Lowercase" for step in normalizer.get("normalizers", [normalizer]) if step)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    @property
    def known(self) -> list[str]:
        """The words whose ids are remembered, those met last first."""
        return [w for w in self.words.to_pylist() if w]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end.

        Texts are split, and their words told apart and looked up, by Arrow; only new words are looked at one by one.
        """
        if self.lowers:  # but special tokens are told by their case
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # No token spans ASCII white space, and no normalisation crosses it.
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        pieces = _split_ends(words.dictionary).dictionary_encode()
        found = self._know(pieces.dictionary).take(pieces.indices)
        ids = pa.LargeListArray.from_arrays(found.offsets.to_numpy()[::2], found.values).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]

    def _know(self, pieces: pa.Array) -> pa.LargeListArray:
        """The ids of each of these distinct pieces, which are remembered before all others."""
        at = pc.fill_null(pc.index_in(pieces, value_set=self.words), -1).to_numpy()
        letters = pc.utf8_is_alpha(pieces).to_numpy(zero_copy_only=False)
        plain, other = np.flatnonzero((at < 0) & letters), np.flatnonzero((at < 0) & ~letters)
        new = np.concatenate((plain, other))
        learned = self._learn(pieces.take(pa.array(plain)).to_pylist(), pieces.take(pa.array(other)).to_pylist())
        unused = np.ones(len(self.words), bool)
        unused[at[at >= 0]] = False
        at = at.astype(np.int64)
        at[new] = len(self.words) + np.arange(len(new))
        ids = pa.concat_arrays([self.word_ids, learned]).take(pa.array(at))
        older = pa.array(np.flatnonzero(unused)[: max(0, REMEMBERED_WORDS - len(pieces))])
        self.word_ids = pa.concat_arrays([ids, self.word_ids.take(older)])
        self.words = pa.concat_arrays([pieces, self.words.take(older)])
        return ids

    def _learn(self, plain: list[str], other: list[str]) -> pa.LargeListArray:
        """The ids of words of letters alone, then those of other pieces."""
        lengths, ids = [], [np.array([], np.int32)]
        for words, marked in ((plain, True), (other, False)):
            for at in range(0, len(words), 200):
                part = words[at : at + 200]
                if marked:
                    together = np.array(self._ids([" ".join(part)])[0], np.int32)
                    ends = np.flatnonzero(self.ends[together]) + 1
                    if len(ends) == len(part):
                        lengths.extend(np.diff(ends, prepend=0))
                        ids.append(together)
                        continue
                for single in self._ids(part):
                    lengths.append(len(single))
                    ids.append(np.array(single, np.int32))
        return _lists(lengths, np.concatenate(ids))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _lists(lengths: list[int], values: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), values)


def _split_ends(words: pa.Array) -> pa.Array:
    """Each word without its trailing punctuation, then that punctuation; or the whole word, then an empty one.

    The two are encoded apart only after a letter that no normalisation takes apart, and never in a special token.
    """
    stems = pc.ascii_rtrim(words, characters=string.punctuation)
    apart = pc.and_not(pc.match_substring_regex(stems, r"[A-Z\p{Ll}]$"), pc.match_substring(words, "<|"))
    lengths = pc.binary_length(words).to_numpy()
    first = pc.if_else(apart, pc.binary_length(stems), pc.binary_length(words)).to_numpy()
    bounds = np.concatenate(([0], np.cumsum(np.column_stack((first, lengths - first))))).astype(np.int32)
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), text.buffers()[2])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    files: int | None = None,
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ORC files under ``path`` in ascending id order.

    A null text counts as empty, and documents without an id come first.  Rows that repeat an id all stay, in an order
    that depends on their texts alone.  ``files`` defaults to the session's shuffle partitions.  Other columns are not written.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(tokenizer_json)
    ordered = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    schema = f"file int, doc_id {dict(ordered.dtypes)['doc_id']}, start_in_file bigint, n_tokens int, token_ids array<int>"

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, start = _encoder(shared.value), 0
        file = TaskContext.get().partitionId()
        for batch in batches:
            begin, size = 0, 0
            for at in range(batch.num_rows):
                size += len(batch.column(1)[at].as_buffer())
                if size < BLOCK_BYTES and at < batch.num_rows - 1:
                    continue
                rows = batch.slice(begin, at + 1 - begin)
                ids, offsets = encoder.encode(rows.column(1))
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": pa.array(np.full(rows.num_rows, file, np.int32)),
                        "doc_id": rows.column(0),
                        "start_in_file": pa.array(start + offsets[:-1]),
                        "n_tokens": pa.array(np.diff(offsets).astype(np.int32)),
                        "token_ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    }
                )
                start += int(offsets[-1])
                begin, size = at + 1, 0

    encoded = ordered.mapInArrow(of_partition, schema)
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("orc.row.index.stride", 10_000).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids): ``start`` counts the tokens of all documents before this one."""
    rows = spark.read.orc(path)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = totals.select(F.col("file").alias("of"), F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(before), F.col("file") == F.col("of")).select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids")


def ids_crc32(token_ids: Column) -> Column:
    """The CRC-32 of an array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def of_batch(ids: pa.Array) -> pa.Array:
        flat, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return of_batch(token_ids)
