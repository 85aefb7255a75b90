"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

import corpus_pipeline
from tests.llm.rows import prose


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(7, a), (5, a), (5, a), (None, a), (7, b), (None, c), (None, c), (None, d)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, a), (7, b), (None, c), (None, d)], key=str)


def test_personal_data_is_hidden_in_its_own_text(spark):
    # An invented name and address.
    plain = prose(1, 60)
    rows = [(i, f"quillfeather one{i}@example.org {plain}" if n else plain, 0) for i in (1, None) for n in (0, 1)]
    rows += [(i, prose(i, 60), 0) for i in range(100, 200)]
    hidden = corpus_pipeline.hide_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").where("doc_id = 1 or doc_id is null")
    assert sorted((str(r.doc_id), r.text) for r in hidden.collect()) == sorted((i, t) for i in ("1", "None") for t in (plain, f"[TERM] [EMAIL] {plain}"))
