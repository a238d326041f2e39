"""The whole pipeline on made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, docs, folder_of):
    prose = lambda start: " ".join(f"word{i}" for i in range(start, start + 200))
    item = " ".join(f"item{i}" for i in range(30))
    secret = "token = 0123456789abcdef0123456789abcdef"  # made up for this test
    texts = [prose(0), prose(0), "too short", prose(500) + " " + item, prose(900) + " " + secret, None, "so it goes " * 50]
    table = docs(texts)
    folder_of(spark.createDataFrame([(1, item)], "item_id long, text string"), "benchmark")
    folder = folder_of(table)
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == table.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: prose(0), 4: prose(900) + " [secret]"}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == [0, 4]


def test_stages_keep_columns_that_share_names_with_their_own(spark, docs, folder_of):
    prose = " ".join(f"word{i}" for i in range(200))
    table = docs([prose, prose, None]).selectExpr("*", "doc_id AS leak_id", "'a' AS text_key_", "1 AS kept_id", "2 AS row", "3 AS id")
    folder = folder_of(spark.createDataFrame([(1, prose[:99])], "item_id long, text string").limit(0), "benchmark")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == table.columns, name
    assert [tuple(r)[5:] for r in kept.collect()] == [(0, "a", 1, 2, 3)]
