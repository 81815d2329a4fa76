"""Nutrition-grade jobs: rule grades, model replies, hand labels, a learned
classifier, and the scoring step that publishes the graded item dimension."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import classifier, grading
from tillroll.plans.warehouse import PosWarehouse
from tillroll.schemas import DIM_ITEMS_COLUMNS
from tillroll.session import shared_dir
from tillroll.sources.scratch import materialize
from tillroll.sources.store import TableStore, default_store_root
from tillroll.sources.tables import Tables


def rule_grade_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword grade of every item in the item dimension."""
    return grading.rule_grade_items(PosWarehouse.for_input(spark, tables_dir).dim_items.frame)


def validate_grade_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged model replies turned into valid grades, with fallbacks marked."""
    return grading.validate_grade_replies(Tables(spark, tables_dir).grade_replies)


def latest_item_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current model grade per item: its latest valid reply, else the fallback."""
    replies = Tables(spark, tables_dir).grade_replies
    return grading.latest_item_grades(replies)


def model_grade_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items the grading model must still score: never asked about, or never answered with a grade."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    return grading.grade_backlog(wh.dim_items.frame, wh.priced_lines, wh.tables.grade_replies)


def grade_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose hand labels disagree."""
    return grading.grade_label_conflicts(Tables(spark, tables_dir).grade_labels)


def rule_graded_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = PosWarehouse.for_input(spark, tables_dir).dim_items.frame
    return items.withColumn("nutri_score", grading.rule_grade(
        F.col("item_name"), F.col("category"), F.col("sub_category")))


def price_margin_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average price, margin and unit cost per rule grade."""
    return grading.price_margin_by_grade(rule_graded_items(spark, tables_dir))


def grade_price_gap_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main category, healthy (A/B) against unhealthy (D/E) average price."""
    return grading.grade_price_gap_by_category(rule_graded_items(spark, tables_dir))


def _grade_and_join(items: DataFrame, graded_distinct: DataFrame) -> DataFrame:
    """Materialise grades of distinct items, then join them back to every item row."""
    keys = grading.ITEM_TEXT
    fixed = materialize(graded_distinct.withColumnsRenamed({k: f"_g_{k}" for k in keys}), "grades")
    cond = [items[k].eqNullSafe(fixed[f"_g_{k}"]) for k in keys]
    return items.join(fixed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def publish_graded_items(spark: SparkSession, tables_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Grade each distinct item once with the rule scorer, store the grades,
    join them back and replace the published dim_items with the graded rows."""
    items = PosWarehouse.for_input(spark, tables_dir).dim_items.frame
    distinct = items.select(*grading.ITEM_TEXT).distinct()
    graded = distinct.withColumn("nutri_score", grading.rule_grade(
        F.col("item_name"), F.col("category"), F.col("sub_category")))
    out = _grade_and_join(items, graded).select(*DIM_ITEMS_COLUMNS, "nutri_score")
    store = TableStore(spark, store_root or default_store_root(spark, "warehouse", tables_dir))
    store.publish({"dim_items": out})
    return store.read("dim_items")


def score_items_model(spark: SparkSession, tables_dir: str,
                      scorer: grading.ReplyScorer | None = None,
                      max_concurrent: int | None = None) -> DataFrame:
    """Grade every item through a reply scorer called once per distinct item.

    ``scorer`` is any function from a batch of items to raw replies, such as
    :func:`tillroll.operators.grading.completion_scorer` around a hosted model
    client. Without one, the offline keyword scorer answers. Invalid replies and
    failed calls become the fallback grade and are flagged. ``max_concurrent``
    caps the scorer calls in flight.
    """
    items = PosWarehouse.for_input(spark, tables_dir).dim_items.frame
    replies = grading.score_distinct_items(items, scorer or grading.keyword_scorer, max_concurrent)
    joined = _grade_and_join(items, grading.graded_from_replies(replies))
    return joined.select("item_id", "item_name", "category", "sub_category", "nutri_score",
                         "is_fallback")


def _model_dir(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/tillroll/models/grade_classifier/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def grade_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the non-held-out hand labels, store the model, record held-out
    agreement next to it, and predict a grade for every item."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    labels = wh.tables.grade_labels
    items = wh.dim_items.frame
    model = classifier.fit_grade_model(labels)
    target = model_dir or _model_dir(spark)
    model.write().save(f"{target}/model")
    classifier.held_out_agreement(model, labels, items).write.mode("errorifexists").json(
        f"{target}/held_out_agreement")
    return classifier.predict_grades(model, items)


def grade_classifier_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out agreement of the grade classifier: pairs compared and share agreeing."""
    wh = PosWarehouse.for_input(spark, tables_dir)
    labels = wh.tables.grade_labels
    return classifier.held_out_agreement(classifier.fit_grade_model(labels), labels,
                                         wh.dim_items.frame)
