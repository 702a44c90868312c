"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix, and write token files.

``run(spark, folder)`` applies the stages to ``documents`` of a folder of Parquet tables; every stage's result is
written under the session's ``spark.checkpoint.dir`` and read again by the next, so a lost executor or a restart never
reaches back beyond the stage at work.

Every stage takes null and empty texts, repeated rows and empty tables.  A text without words is no benchmark text and
as severe as a text without telling words; all texts without words are near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, simhash_dedup, token_files, toxicity
from ledgerline.llm.queries import tokenizer_file
from ledgerline.sinks.tables import work_location


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose expected severity, learned from the labelled ones, reaches one half."""
    grades = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.remove_toxic(docs, toxicity.fit_documents(docs, grades), reject_from=0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_each(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), share=0.05, window_words=13)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target weights."""
    return mixing.take_mixed(docs, weights=(3, 1, 2), total_share=1.5, most_copies=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return their content: id, place in the corpus, length and ids of every document."""
    path = work_location(spark, "corpus_tokens")
    token_files.write_token_files(docs, path, tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_location(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
