"""The corpus operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    importance_resampling,
    language_model,
    mixing,
    personal_data,
    simhash_dedup,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from ledgerline.sinks.tables import work_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark in windows of 13 words; a twentieth of its words is too much."""
    found = decontamination.matches(F.col("text"), _table(spark, folder, "benchmark"), window_words=13)
    rows = _table(spark, folder, "documents").select("doc_id", found.alias("found"))
    items = F.col("found.items")
    return rows.select(
        "doc_id",
        "found.n_words",
        decontamination.hit_words(F.col("found")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("found")).alias("contaminated"),
    )


def severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    """The severity model fitted to the labelled documents of a folder."""
    grades = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_documents(_table(spark, folder, "documents"), grades)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document and whether it is to be rejected."""
    score = toxicity.severity(F.col("text"), severity_model(spark, folder))
    return _table(spark, folder, "documents").select("doc_id", score.alias("severity")).withColumn("toxic", F.col("severity") >= 0.5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing fingerprint bits."""
    found = simhash_dedup.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 3, 1, 2 in turn and grow to 150 % of all words."""
    drawn = mixing.mix(_table(spark, folder, "documents"), weights=(3, 1, 2), total_share=1.5, most_copies=2.0)
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the token files written for the corpus."""
    path = work_location(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(), end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", F.col("n_tokens").cast("bigint").alias("n_tokens"), token_files.ids_crc32(F.col("token_ids")).alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document; the four basic kinds also counted and digested."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    basic = ("email", "ip", "card", "phone")
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        *(F.size(personal_data.of_kinds(F.col("spans"), kind)).cast("bigint").alias(f"n_{kind}") for kind in basic),
        F.sha2(personal_data.span_list(personal_data.of_kinds(F.col("spans"), *basic)).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_extraction.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more, and whether a vector stays when one of each group does."""
    found = embedding_dedup.linked_vectors(_table(spark, folder, "embeddings"), least_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and unigram scores of all documents; a seventh of them, by a checksum of the id, is held out of training."""
    bucket = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    scored = language_model.score_texts(_table(spark, folder, "documents"), training=bucket != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts_of_documents(spark: SparkSession, folder: str, name: str = "piece_bpe_32k.model") -> DataFrame:
    """The size of every document in bytes and tokens, and whether it is too long for a context of 4096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        n_tokens = token_counts.token_count(F.col("text"), file.read())
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    counted = _table(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, in standard deviations."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=32).withColumn("deviation", F.col("deviation").cast("bigint"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that a weighted draw takes for resembling the benchmark, ranked, beside all others."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), share=(5, 100), least_words=20)
