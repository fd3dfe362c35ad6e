import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns, name
    tokens = corpus_pipeline.run(spark, folder)
    assert 0.8 * source.count() < tokens.select("doc_id").distinct().count() < source.count()


def test_null_and_repeated_ids_lose_no_clean_document_and_keep_no_copy(spark):
    # Invented texts; the last one differs from "long" by a word.
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "no id"), (None, "no id either"), (1, "same"), (1, "same"), (1, "other"), (2, long), (2, long + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.without_exact_copies(spark, docs, "")
    assert sorted(r.text for r in exact.collect()) == sorted({text for _, text in rows})
    near = [r.text for r in corpus_pipeline.without_near_copies(spark, exact, "").collect()]
    assert len(near) == 5 and {"no id", "no id either", "same", "other"} < set(near)


def test_a_missing_language_is_filled_in(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    unnamed = docs.withColumn("lang", F.when(F.col("doc_id") % 10 != 0, F.col("lang")))
    found = corpus_pipeline.with_known_language(spark, unnamed, "")
    assert found.where("lang IS NULL").count() == 0 < found.where("doc_id % 10 = 0").count()
