"""The stages on the table with nulls and repeated rows, and on small odd tables."""

import corpus_pipeline
import pytest
from chorus.llm.common import materialize, read_named

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row long, doc string"


def test_stages_keep_the_columns_and_lose_only_what_they_reject(spark, odd):
    docs = read_named(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, n = docs.columns, docs.count()
        docs = materialize(stage(spark, docs, odd), name)
        if name != "packing":
            assert docs.columns == before and 0.7 * n < docs.count() <= n
    assert docs.where("length > 2048 or offset + length > 2048").count() == 0 and docs.count() > 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_nulls_and_clashing_names(spark, odd, name, stage):
    text = " ".join(f"word{i % 90} of the" for i in range(200))
    rows = [(1, text, "en", "s", 9, "a", 1, "b"), (1, text, "en", "s", 9, "a", 1, "b"), (None, None, None, None, None, None, None, None),
            (None, text + " end", None, None, None, None, None, None), (3, "", "xx", "s", 0, "a", 1, "b"), (4, "w " * 50_000, "en", "s", 1, "c", 2, "d")]
    for given in (rows, []):
        docs = spark.createDataFrame(given, SCHEMA)
        got = stage(spark, docs, odd)
        assert name == "packing" or got.columns == docs.columns
        assert got.count() <= len(given) or name == "packing"


def test_one_row_of_repeated_ones_stays(spark, odd):
    texts = ["some words that are all the same in here", "quite another text with different words"]
    rows = [(doc_id, texts[i]) for i, doc_id in enumerate([5, None]) for _ in range(3)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd)
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
