"""Stages from documents to token ids on rows with repeated and missing ids. All texts are made up for the tests."""

import random

import corpus_pipeline


def _text(seed):
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(["an", "the", "re", "ing", "ou"], k=3)) for _ in range(60))


def test_repeated_and_missing_ids(spark, scratch_dir):
    rows = [(n, _text(n), "en", "web", len(_text(n))) for n in (1, 1, 2, 3, None, None)]
    rows += [(None, _text(2), "en", "web", len(_text(2))), (None, _text(7), "en", "web", len(_text(7)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    want = {(1, _text(1)), (2, _text(2)), (3, _text(3)), (None, _text(7)), (None, rows[4][1])}
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    assert left.columns == docs.columns and left.count() == len(want)
    assert {(r.doc_id, r.text) for r in left.collect()} == want
    good = corpus_pipeline.keep_good_texts(spark, docs.where("doc_id is not null or text is null").unionByName(
        docs.where("doc_id = 3").selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")), scratch_dir)
    assert sorted(str(r.doc_id) for r in good.collect()) == ["1", "1", "2", "3", "None"]
