"""Samples that every task draws for its own rows."""

from pyspark.sql import functions as F

from ledgerline.llm.groups import hashed_share
from ledgerline.llm.language_model import frequent_words


def test_a_hashed_share_has_about_the_wanted_size_and_is_whole_for_few_rows(spark):
    rows = spark.range(20_000)
    drawn = rows.filter(hashed_share(F.col("id"), 2_000, 20_000))
    assert 1_800 < drawn.count() < 2_200
    assert rows.filter(hashed_share(F.col("id"), 20_000, 20_000)).count() == 20_000


def test_frequent_words_are_the_most_frequent_ones(spark):
    counts = spark.createDataFrame([(b"w%d" % i, 1 + 1000 // (i + 1)) for i in range(1000)] + [(b"", 5000)], "word binary, n bigint")
    found = frequent_words(counts, 20)
    assert found == [(b"w%d" % i, 1 + 1000 // (i + 1)) for i in range(20)]
    assert len(frequent_words(counts, 5000)) == 1000
