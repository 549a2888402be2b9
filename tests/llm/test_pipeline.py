"""The corpus pipeline on the small tables, with repeated rows and rows without an id added."""

import corpus_pipeline
from kestrel.session import work_path


def test_stages_keep_the_columns_and_drop_what_they_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = docs.limit(3).unionAll(docs.limit(2).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    kept = docs.unionAll(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, small_dir), "test")
        assert kept.columns == docs.columns and kept.count() > 0.5 * before.count(), name
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir)
    assert tokens.count() == kept.count()


def test_each_stage_drops_the_right_documents(spark):
    """Made-up documents: two near copies, one with a test item inside, one without text."""
    item = "which river flows past the old mill at the edge of the northern valley in spring"
    plain = [" ".join(f"w{k}x{n}" for n in range(40)) for k in range(8)]
    texts = [*plain, plain[0] + " again", f"intro {item} outro", None]
    docs = spark.createDataFrame([(k, x, "en", "ab"[k % 2], 0) for k, x in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    folder = work_path(spark, "pipeline-test")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(name):
        return sorted(r.doc_id for r in stages[name](spark, docs, folder).collect())

    assert ids("near duplicates") == [0, 1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert ids("benchmark leaks") == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]
    assert set(ids("source mix")) <= set(range(11))
    tokens = stages["token files"](spark, docs, folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in tokens] == list(range(11)) and tokens[-1].n_tokens == 1


def test_stages_run_on_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name
