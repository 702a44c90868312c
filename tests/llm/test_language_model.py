"""The classes of the language model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm.language_model import WIDTH, encode, fit_vocabulary, log_chances, rare_words, score_texts, split_texts, split_tokens, table_size, update, weight_rows


def test_frequent_words_and_endings_have_classes_of_their_own(spark):
    counts = spark.createDataFrame([(b"w%03d" % i, 1000 - i) for i in range(400)] + [(b"", 5000)], "word binary, n bigint")
    table = fit_vocabulary(counts)
    assert table.singles >= 40 and len(table.endings) >= 48 and table.shared >= 8
    assert len({table.class_of(b"w%03d" % i) for i in range(80)}) == 80


def test_chances_of_all_parts_sum_to_one(spark):
    """The three softmaxes share out the whole probability, whatever the weights."""
    counts = spark.createDataFrame([(b"w%03d" % i, 1000 - i) for i in range(400)] + [(b"", 5000)], "word binary, n bigint")
    table = fit_vocabulary(counts)
    parts = np.arange(table.classes * WIDTH)
    parts = parts[(parts // WIDTH >= table.singles) | (parts % WIDTH == 0)]
    weights = np.random.default_rng(1).normal(size=(1 << 13, WIDTH)).astype(np.float32)
    bias, features, total = table.priors(), np.tile([5, 7, 11, 13], (len(parts), 1)), np.zeros(len(parts))
    for tokens, softmax, outcomes in table.steps(parts):
        total[tokens] += log_chances(weights, bias[softmax], weight_rows(features[tokens], softmax, len(weights)), outcomes)
    assert len(parts) > 800 and abs(np.exp(total).sum() - 1) < 1e-3


def test_rare_words_are_counted_for_each_document(spark):
    counts = spark.createDataFrame([(b"w%03d" % i, 1000 - i) for i in range(400)] + [(b"", 5000)], "word binary, n bigint")
    table = fit_vocabulary(counts, known=100)
    texts = [b"w001 New w300 new", b"", None, b"w300 odd w002", b"w003"]
    documents = [split_tokens(t) for t in texts]
    data = encode(documents, table)
    assert data.parts.tolist() == [table.part_of(w) for d in documents for w in d]
    got = [{r["word"]: r["times"] for r in rare} for rare in rare_words(data, len(documents)).to_pylist()]
    assert got == [{b"new": 2, b"w300": 1}, {}, {}, {b"w300": 1, b"odd": 1}, {}]


def test_whole_arrays_are_split_like_single_texts():
    # Made-up texts: other white space, bytes that are no UTF-8, control characters.
    texts = [b"", None, b" ", b"One", b" A\xff \xe9B ", "\u00c9\u00a0x \u2003 Y".encode(), b"\x1cX\x0b\x0cY\x1f\tz\r\n\x00 \x85"]
    assert split_texts(pa.array(texts, pa.binary())).to_pylist() == [split_tokens(t) for t in texts]
    assert split_texts(pa.array(texts, pa.binary()).slice(3, 2)).to_pylist() == [split_tokens(t) for t in texts[3:5]]


def test_features_stay_within_a_text(spark):
    counts = spark.createDataFrame([(b"a", 3), (b"b", 2), (b"", 5)], "word binary, n bigint")
    table = fit_vocabulary(counts)
    texts = [b"a b a b", b"", b"b", b"b a new a"]
    together = encode(split_texts(pa.array(texts)), table).features
    assert (together == np.concatenate([encode([split_tokens(t)], table).features for t in texts])).all()


def test_shared_features_add_up_in_an_update():
    rng = np.random.default_rng(2)
    for size in (1 << 13, 1 << 17):
        rows, outcomes = rng.integers(size - 40, size, (300, 4)), rng.integers(0, WIDTH, 300)
        weights, seen, bias = np.zeros((size, WIDTH), np.float32), np.zeros(size, np.float32), np.zeros((300, WIDTH), np.float32)
        want, often = np.zeros((size, WIDTH)), np.bincount(rows.ravel(), minlength=size)
        slope = np.full((300, WIDTH), 1 / WIDTH)
        slope[np.arange(300), outcomes] -= 1
        for r, s in zip(rows, slope):
            for one in r:
                want[one] -= s * 0.1 / np.sqrt(often[one] + 1)
        update(weights, seen, bias, rows, outcomes, 0.1)
        assert (seen == often).all() and np.abs(weights - want).max() < 1e-5


def test_the_table_of_weights_grows_with_the_corpus():
    assert table_size(0) == 8192 < table_size(10**8) < table_size(10**10) < table_size(10**13)


def test_odd_rows(spark):
    rows = [(1, "a b c " * 50_000), (1, "a b c"), (None, None), (2, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"word": F.lit("x"), "n": F.lit(1), "row": F.lit(2), "rare": F.lit(3)})
    got = score_texts(docs, training=F.col("doc_id") == 1).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 4, 150_001] and all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), training=F.lit(True)).count() == 0
    untrained = score_texts(docs, training=F.lit(False)).collect()
    assert len(untrained) == 5 and all(r.train_tokens == r.n_known == 0 and r.base_score == 0 for r in untrained)
