"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination as dc
from tillroll.llm import centroids, collocations, language, mixing, neighbours, pages, repeats, reputation, simhash

#: Sources take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]
#: Host and path of each rule; it also holds for all subdomains.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str = "doc_id"):
    """One document in five, by a hash of its id, teaches nothing and only tests."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that differ in a few words, so that one of each group can be kept."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell the language of every document from its text."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~_held_out()))
    return (language.identify(docs.select("doc_id", _held_out().alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "accepted"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that stand in the corpus twice."""
    kept = repeats.remove_repeats(_table(spark, sf_dir, "documents"), size=35, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that hold passages of benchmark items, 13 words or whole items long."""
    found = dc.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), size=13, one_in=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation.

    A page's label is the one of its id; low quality or toxicity makes it bad.
    """
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    labels = _table(spark, sf_dir, "labels").select(F.col("doc_id").alias("page"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return reputation.judge_urls(_table(spark, sf_dir, "pages"), labels, rules)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words keep to each other most."""
    return collocations.collocations(_table(spark, sf_dir, "documents"), least=30, top=2000)


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings around sixteen centroids."""
    found = centroids.cluster(_table(spark, sf_dir, "embeddings"), count=16, rounds=3)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def mixed_document_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mixed_sizes(_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
