"""The whole pipeline on the small and the odd tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        before = docs.count()
        for _, step in corpus_pipeline.STAGES[:3]:
            after = corpus_pipeline.stage(step(spark, docs, folder))
            assert after.columns == docs.columns
            assert 0.5 * docs.count() < after.count() <= docs.count()
            docs = after
        assert docs.count() < before
    packed = corpus_pipeline.run(spark, folder)
    places = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r["sum(length)"] for r in places) <= 2048
