import corpus_pipeline
from tests.llm.corpora import documents, prose


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (prose(i, 40) for i in range(3))
    rows = [(1, a), (2, a), (2, b), (3, b), (5, c), (5, c), (None, c), (None, prose(4, 40)), (None, prose(4, 40)), (6, None), (6, None)]
    docs = documents(spark, [(i, t, "xx", "s0", 0) for i, t in rows])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (5, c), (None, prose(4, 40)), (6, None), (6, None)], key=str)


def test_columns_of_any_name_survive(spark):
    rows = [(i, prose(i // 2, 40), i * 7, i, "x") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, row long, component_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[::2]


def test_whole_run(spark, scratch):
    """Documents with copies, a benchmark passage, an invented password and a text without letters."""
    passage = prose("item", 15)
    texts = [*(prose(i, 60) for i in range(30)), prose(3, 60), f"{prose(40, 30)} {passage} {prose(41, 9)}", f"{prose(42, 50)} password=Hidden12345 ka", "12 !?", None]
    documents(spark, [(i, t, "xx" if i % 3 else "yy", f"s{i % 2}", 0) for i, t in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    found = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert not found.keys() & {30, 31, 33, 34} and len(found) >= 25
    assert all("Hidden" not in t for t in found.values())
    assert all(t == texts[i] for i, t in found.items() if i < 30)


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = documents(spark, [(i, t, None, "s0", 0) for i, t in enumerate(["ka lo", "é", "12 !?", "", None])])
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}
