"""Token counts of the compiled transducer against the tokenizer library."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries, token_counts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def random_texts(seed: int, n: int) -> list[str]:
    """Made-up strings of word parts, runs of one character, spaces, marks and rare characters."""
    rng = random.Random(seed)
    parts = ["the", "ing", "un", "A", "tion", " ", "  ", "▁", "\n", "\t", "=", "--", "é", "é", "漢字", "한국", "क़", "\U0001f600", "\x00", "<0x0A>", "</s>", "0", "3.14"]
    return ["".join(rng.choice(parts) * rng.choice((1, 1, 1, 2, 40)) for _ in range(rng.randrange(12))) for _ in range(n)]


def test_counts_equal_the_library(model, library):
    transducer = token_counts.compile_model(model)
    texts = random_texts(1, 3000)
    assert transducer.count_texts(pa.array(texts, pa.large_string())).tolist() == library(texts)


def test_long_texts_without_spaces(model, library, monkeypatch):
    """Chunks that start within a word depend on the chunks before them, also across blocks."""
    transducer = token_counts.compile_model(model)
    texts = ["=" * 5000, "", " " * 3000, "漢字" * 2000, "abcabcab" * 900, "x", "ha" * 3000 + " the end"]
    whole = transducer.count_texts(pa.array(texts, pa.large_string())).tolist()
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 1001)
    assert transducer.count_texts(pa.array(texts, pa.large_string())).tolist() == whole == library(texts)


def test_states_start_anew(model, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 50)
    transducer = token_counts.compile_model(model)
    for seed in range(4):
        texts = random_texts(seed, 50)
        assert transducer.count_texts(pa.array(texts, pa.large_string())).tolist() == library(texts)


def test_null_empty_repeated_rows_and_other_columns(spark, model, library):
    rows = [(1, None), (1, ""), (2, "same words"), (2, "same words"), (None, "word " * 100_000)]
    frame = spark.createDataFrame(rows, "id bigint, text string").withColumns({"n_tokens": F.lit("x"), "tokens": F.lit(0)})
    got = [r[0] for r in frame.select(token_counts.token_count(F.col("text"), model)).collect()]
    assert got == library([t or "" for _, t in rows])
    assert frame.limit(0).select(token_counts.token_count(F.col("text"), model)).collect() == []


def test_documents_with_sizes_and_limit(spark, tables, library):
    got = queries.token_counts_of_documents(spark, tables)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    want = dict(zip(texts, library(list(texts.values()))))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {i: (len(t.encode()), want[i], want[i] > 4096) for i, t in texts.items()}


def test_models_that_change_texts_are_refused(model, monkeypatch):
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "normalize", lambda self, text: text.lower())
    with pytest.raises(ValueError, match="normalisation"):
        token_counts.compile_model(model)
