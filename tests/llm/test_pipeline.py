"""The corpus pipeline, stage by stage, on rows that the tests make up."""

import re
from collections import Counter

import corpus_pipeline as pipeline
from clicklens.llm import quality


def test_filtering_on_the_verdict_does_not_repeat_the_work(docs):
    kept = quality.judge(docs).where("kept").select("doc_id")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 3


def test_stages(spark, docs, texts):
    # repeated and null ids beside the usual rows
    more = docs.where("doc_id IN (0, 9, 20)")
    raw = docs.unionByName(more).unionByName(more.selectExpr("CAST(NULL AS long) AS doc_id", "text", "lang", "source", "n_chars"))
    judged = {row.doc_id: row.kept for row in quality.judge(docs).collect()}
    good = pipeline.drop_junk(spark, raw, "")
    assert good.columns == raw.columns
    assert Counter(r.text for r in good.collect()) == Counter(
        r.text for r in raw.collect() if judged[r.doc_id if r.doc_id is not None else texts.index(r.text)]
    )
    cut = pipeline.cut_repeated_lines(spark, good, "")
    assert cut.columns == raw.columns and all(re.search(r"\S", row.text) and row.n_chars == len(row.text) for row in cut.collect())
    single = pipeline.drop_near_copies(spark, good, "")
    left = Counter(row.text for row in single.collect())
    # of the first three texts, one and its copies, one stays
    assert single.columns == raw.columns and set(left.values()) == {1} and sum(left[text] for text in set(texts[:3])) == 1
    assert set(texts[17:-1]) & {row.text for row in good.collect()} <= set(left)


def test_run(spark, docs, no_docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    encoded = pipeline.run(spark, f"{tmp_path}/some")
    assert encoded.columns == ["doc_id", "ids"] and encoded.where("size(ids) > 0").count() == encoded.count() > 10
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0
