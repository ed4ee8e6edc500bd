"""Pipeline stages on odd rows.  All texts are made up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_of_copies_stays(spark):
    text = "seven lamps burned by the river while the market slowly closed for the evening"
    rows = [(10, text), (10, text), (11, text), (None, text), (10, "another text under the same id"), (12, None), (13, ""), (14, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", text, rows[4][1], rows[7][1]])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "").count() == 0
