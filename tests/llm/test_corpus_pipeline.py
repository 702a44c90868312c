"""Every stage of the corpus pipeline on rows with nulls, empty texts and repeats, made up for this test."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wise owls watch in silence"
PLAIN = "a clean text about gardens with roses tulips and many other flowers that grow in spring"


@pytest.fixture()
def folder(spark, workdir):
    # One labelled text in four is toxic; a text without any telling word gets about that severity.
    labels = [(i, 1, int(i % 4 == 1)) for i in range(100, 200)]
    rows = [(i, f"{'vile hateful words' if i % 4 == 1 else 'kind friendly words'} number {i} of this text", "en", "b", 1) for i in range(100, 200)]
    rows += [(1, PLAIN, "en", "a", 9), (2, PLAIN, "en", "a", 9), (3, PASSAGE, "en", "a", 9), (4, None, None, None, None), (5, "", "en", "b", 0)]
    rows += [(6, "one repeated row of a text that nothing else is like", "en", "b", 1)] * 2 + [(7, "vile hateful words again and again", "de", "b", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    kept = ids(stages["toxicity"](spark, docs, folder))
    assert kept >= {1, 2, 3, 4, 5, 6} and 7 not in kept and not {i for i in kept if i >= 100 and i % 4 == 1}
    single = stages["near-duplicates"](spark, docs, folder)
    assert {1, 3} <= ids(single) and 2 not in ids(single) and single.filter("doc_id = 6").count() == 1
    assert ids(docs) - ids(stages["decontamination"](spark, docs, folder)) == {3}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert stages["token files"](spark, docs, folder).count() == docs.count()


def test_whole_run(spark, folder):
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert got and not got & {2, 3, 7}
