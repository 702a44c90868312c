"""Mixing, token files, the language model and embedding links against direct computations, with odd rows."""

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import mixing, queries, token_files
from ledgerline.llm.embedding_dedup import linked_vectors
from ledgerline.llm.language_model import score_texts


def test_mix_meets_targets(spark, tables):
    got = queries.source_mix(spark, tables).toPandas()
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source").toPandas()
    assert (got.taken <= 2 * got["size"]).all() and len(got) == len(docs)
    by = got.merge(docs, on="doc_id").groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"), top=("size", "max"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1 and ((by.taken - by.target).abs() <= by.top).all()
    again = queries.source_mix(spark.newSession(), tables).toPandas()
    assert got.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))


def test_targets_stop_at_twice_the_size():
    assert mixing.reshare([10, 10, 100], [3, 1, 2]) == [20, 20, 140]
    assert mixing.reshare([0, 0], [3, 1]) == [0, 0]


def test_mix_odd_rows(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, None, None), (2, "", "t"), (3, "c " * 50000, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumns({"copies": F.lit("x"), "key": F.lit(0)})
    taken = mixing.take_mixed(docs, most_copies=2.0)
    assert taken.columns == docs.columns and max(Counter((r.doc_id, r.source) for r in taken.collect()).values()) <= 4
    assert mixing.take_mixed(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, workdir):
    from tokenizers import Tokenizer

    definition = queries.tokenizer_file()
    rows = [(3, "Don't stop... <|endoftext|> x<|endoftext|>."), (1, None), (None, "first"), (2, "É é «a».\tb c\n"), (2, "again"), (9, "long " * 50000), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("file", F.lit(1))
    token_files.write_token_files(docs, f"{workdir}/tokens", definition, end_id=2, files=3)
    read = token_files.read_token_files(spark, f"{workdir}/tokens")
    got = read.withColumn("crc", token_files.ids_crc32(F.col("token_ids"))).orderBy("start").collect()
    plain, start = Tokenizer.from_str(definition), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, list(row.token_ids)) == (doc_id, start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{workdir}/none", definition, end_id=2)
    assert os.listdir(f"{workdir}/none")


def test_model_beats_unigrams_on_held_out_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, "New\tWORDS only")], "doc_id bigint, text string")
    got = score_texts(docs.unionByName(odd), training=F.col("doc_id") % 5 > 0).toPandas()
    texts = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in (*docs.toPandas().itertuples(index=False), (-1, None), (-2, ""), (-2, "New\tWORDS only"))]
    counts = Counter(w for i, ws in texts if i >= 0 and i % 5 for w in ws)
    total = sum(counts.values())
    want = sorted((i, len(ws), sum(w in counts for w in ws), round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 4)) for i, ws in texts)
    assert sorted(zip(got.doc_id, got.n_tokens, got.n_known, got.base_score.round(4))) == want and (got.train_tokens == total).all()
    held = got[~got.training & (got.doc_id >= 0)]
    assert held.score.sum() > held.base_score.sum() + 0.02 * held.n_tokens.sum()


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    rows = [v for b in base for v in (b, b + 0.12 * rng.normal(size=16), b * 2)] + [base[0]] * 40
    vectors = np.array(rows, np.float32)
    odd = [(None, 9000), ([], 9001), ([0.0] * 16, 9002), ([float("nan")] * 16, 9003), ([None] * 16, 9004), ([1.0, 2.0], 9005)]
    frame = spark.createDataFrame([(v.tolist(), i) for i, v in enumerate(vectors)] + odd, "embedding array<float>, vec_id bigint")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(frame).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = sum(got[i][0] for i in range(len(rows)))
    assert 0.9 * (linked.sum() - len(rows)) <= found <= linked.sum() - len(rows)
    assert all(got[i][0] <= linked[i].sum() - 1 for i in range(len(rows)))
    assert all(got[i] == (0, i) for _, i in odd)
    assert linked_vectors(frame.limit(0)).count() == 0


def test_token_ids_of_random_words():
    """Made-up words of all scripts before punctuation, some of whose letters fall into a letter and a mark."""
    import random

    import pyarrow as pa
    from tokenizers import Tokenizer

    rng = random.Random(8)
    ranges = [(0x21, 0x7F), (0xA1, 0x250), (0x370, 0x530), (0x5D0, 0x5EB), (0x620, 0x6D4), (0x904, 0x980), (0x1E00, 0x2000), (0x3041, 0x30FF), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB00, 0xFB07)]
    letters = [chr(c) for low, high in ranges for c in range(low, high)] + list("İक़ı़̇")
    words = ["PARTİ,", "(Lİ)", "क़.", "ΑΣ.", "ΑΣ"] + ["".join(rng.choices(letters, k=rng.randrange(1, 5))) + rng.choice(["", ".", ",", ")'", "!?", "'s", "'"]) for _ in range(40_000)]
    texts = [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]
    definition = queries.tokenizer_file()
    ids, offsets = token_files.WordEncoder(definition).encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    wrong = [t for t, a, b, w in zip(texts, offsets, offsets[1:], want) if ids[a:b].tolist() != w]
    assert not wrong, wrong[:5]


def test_remembered_words_take_little_memory():
    """A Python worker keeps hundreds of thousands of words; as Python objects they took over 200 bytes each."""
    import tracemalloc

    import pyarrow as pa

    words = pa.array([" ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(50_000))])  # made-up words
    encoder = token_files.WordEncoder(queries.tokenizer_file())
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        encoder.encode(words)
        taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert len(encoder.known) == 50_000
    assert taken < 100 * 50_000


def test_words_met_again_are_not_encoded_again():
    """Encoding new words is most of the work, so a word must outlast hundreds of thousands of others."""
    import pyarrow as pa

    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(410_000)]  # made-up words
    encoder = token_files.WordEncoder(queries.tokenizer_file())
    one_id, encoded = int(encoder.ends.nonzero()[0][0]), []

    def ids(texts):
        encoded.extend(word for text in texts for word in text.split())
        return [[one_id] * len(text.split()) for text in texts]

    encoder._ids = ids
    for part in (words[:1000], words[1000:205_000], words[205_000:], words[:1000]):
        encoder.encode(pa.array([" ".join(part)]))
    assert sorted(encoded) == sorted(words)


def test_words_of_either_case_are_encoded_once():
    import pyarrow as pa
    from tokenizers import Tokenizer

    definition = queries.tokenizer_file()
    encoder = token_files.WordEncoder(definition)
    encoder.encode(pa.array(["Harbour harbour HARBOUR"]))
    assert encoder.lowers and list(encoder.known) == ["harbour"]
    texts = ["<|ENDOFTEXT|> Harbour <|endoftext|>", "IT'S A\u0301 \u0391\u03a3 \u0130", ""]  # only the last token of the first text is a special one
    ids, offsets = encoder.encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want
