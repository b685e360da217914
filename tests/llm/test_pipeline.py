"""The corpus pipeline on a small made-up data folder."""

import corpus_pipeline
from formloom.session import new_workspace


def test_stages_keep_clean_documents(spark):
    folder = new_workspace(spark, "test-pipeline")
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    clean = [(i, f"A clean text number {i} with words {i * 7} and {i * 13} in a row {i * 17}", "en", "s", 9) for i in range(40)]
    junk = [(50 + i, f"BUY!! NOW!! {i}!! CHEAP!! {i * 3}!! DEALS!! HERE!!", "en", "s", 9) for i in range(40)]
    odd = [(100, None, None, None, None), (101, "", "en", None, None), (102, f"so {passage} it is", "en", "s", 9), clean[3], clean[3]]
    spark.createDataFrame(clean + junk + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 50), 0) for i in [*range(40), *range(50, 90)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(range(40))
    assert pieces.groupBy("doc_id", "start").count().where("count > 1").count() == 0
