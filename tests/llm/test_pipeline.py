"""The document pipeline on a small table and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_root}/odd/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        assert kept.count() > 0.5 * docs.count(), name
        docs = kept
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.where(F.col("n_words") <= 0).count() == 0 and mixed.count() > 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Made-up rows: a row twice, copies without an id, a text of its own without one, and an id that two texts share.
    other, alone, shared = ("the cat sat on the mat all day", "rain fell over the hills in the north", "prices rose again in early spring this year")
    rows = [(1, "one text that stands here twice over"), (1, "one text that stands here twice over"), (None, other), (None, other), (None, alone),
            (7, shared), (7, "nobody knew where the old road went"), (9, shared), (None, shared), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], (None, other), (None, alone), (7, shared), rows[6], (8, None)], key=str)


def test_only_texts_from_the_benchmark_go(spark, tmp_path):
    # Made-up rows: an id that a clean text shares with one from the benchmark, and texts without an id.
    item = "how many apples are left when four of the nine are given away"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, f"so {item}"), (None, "clean too")], "doc_id long, text string")
    kept = corpus_pipeline.not_in_benchmark(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(1, "clean"), (None, "clean too")} and len(kept) == 2


def test_stages_leave_other_columns_alone(spark, data_root):
    # The extra columns have names that the operators use inside or for results.
    names = ["_id", "_text", "_print", "_starts", "_key", "_found", "_digest", "id", "print", "own", "mark", "digest", "key", "doc", "score", "n_words", "n_removed", "accepted", "lang_pred"]
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0 and kept.where(" or ".join(f"{n} != concat('{n}', doc_id)" for n in names)).count() == 0, name
