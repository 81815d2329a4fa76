"""Turn the table ``documents`` into training text, stage by stage.

Each stage takes (spark, docs, sf_dir) and decides on all documents that the one
before it kept. Its result is written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, language, mixing, repeats, simhash
from tillroll.llm.queries import SOURCE_WEIGHTS
from tillroll.sources.scratch import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """Rows with all their columns in ``doc``, so that no name clashes with what an operator adds."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is clear. Null texts and texts without a letter have none."""
    return language.identify(_packed(docs), language.train(docs)).where("accepted").select("doc.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of documents that differ in a few words, one: the first by id. Those without an id come last.

    Texts without words, null ones included, count as equal.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that stand in the documents twice. Texts without any, and null ones, stay as they are."""
    found = repeats.remove_repeats(_packed(docs), size=35)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark. Null texts stay."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    # Different texts may share an id, or have none.
    keyed = _packed(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    found = contamination.contamination(keyed, items, size=13, one_in=20, id_col="key").where("contaminated")
    return keyed.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights, dealt out to shuffled shards."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark contamination", not_in_benchmark),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
