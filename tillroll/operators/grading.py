"""Nutrition grades (A best .. E worst) for menu items.

Three sources of grades are supported:

* an offline keyword scorer taken from the grading rubric (:func:`rule_grade`);
* a caller-supplied scorer, such as a client of a hosted language model, run
  once per distinct item in Arrow batches (:func:`score_distinct_items`);
* logged model replies, validated and reduced to the latest valid reply per item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.aggs import exact_mean, exact_sum
from tillroll.functions.text import strip_ws, words

GRADES = ["A", "B", "C", "D", "E"]
FALLBACK_GRADE = "C"

# Rubric keywords. Any of these words grades an item E (checked first) ...
E_WORDS = ["soda", "cola", "energy", "candy", "sugary", "sweet", "fried", "fries"]
# ... otherwise any of these grades it A; everything else is C.
A_WORDS = ["water", "fruit", "fruits", "vegetable", "vegetables", "salad", "unsweetened",
           "coffee", "tea"]

ITEM_TEXT = ["item_name", "category", "sub_category"]


def item_text(name: Column, category: Column, sub_category: Column) -> Column:
    """Item name, category and sub-category joined by spaces, lower-cased; NULL parts empty."""
    parts = [F.coalesce(c, F.lit("")) for c in (name, category, sub_category)]
    return F.lower(F.concat_ws(" ", *parts))


def rule_grade(name: Column, category: Column, sub_category: Column,
               e_words=E_WORDS, a_words=A_WORDS) -> Column:
    """Keyword grade: E on an E word, else A on an A word, else C. Whole words only."""
    w = words(item_text(name, category, sub_category))
    has_e = F.arrays_overlap(w, F.array(*[F.lit(x) for x in e_words]))
    has_a = F.arrays_overlap(w, F.array(*[F.lit(x) for x in a_words]))
    return F.when(has_e, F.lit("E")).when(has_a, F.lit("A")).otherwise(F.lit(FALLBACK_GRADE))


def rule_grade_items(dim_items: DataFrame) -> DataFrame:
    return dim_items.select("item_id", rule_grade(F.col("item_name"), F.col("category"),
                                                  F.col("sub_category")).alias("nutri_score"))


def valid_grade(reply: Column) -> Column:
    """The reply stripped and upper-cased when it is exactly one of A..E, else NULL."""
    g = F.upper(strip_ws(reply))
    return F.when(g.isin(*GRADES), g)


def validate_grade_replies(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each logged reply as a grade; anything invalid (failed call, 'B.', 'F', prose) is C.
    ``keep`` names further reply columns to carry along."""
    g = valid_grade(F.col("reply"))
    return replies.select("request_id", "item_name", "category", "sub_category",
                          F.coalesce(g, F.lit(FALLBACK_GRADE)).alias("grade"),
                          g.isNull().alias("is_fallback"), *keep)


def latest_item_grades(replies: DataFrame) -> DataFrame:
    """Per item: the latest valid grade (ties to the highest request id), else the fallback."""
    validated = validate_grade_replies(replies, keep=("requested_at",))
    latest = F.max(F.when(~F.col("is_fallback"),
                          F.struct("requested_at", "request_id", "grade"))).getField("grade")
    agg = validated.groupBy(*ITEM_TEXT).agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.col("is_fallback")).alias("n_valid"))
    return agg.select(*ITEM_TEXT, F.coalesce("_latest", F.lit(FALLBACK_GRADE)).alias("grade"),
                      F.col("_latest").isNull().alias("is_fallback"), "n_requests", "n_valid")


def grade_backlog(items: DataFrame, lines: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct items without a valid model grade, with what was asked so far and what they sell for."""
    newest = F.max_by(F.struct("error"), F.struct("requested_at", "request_id"))["error"]
    asked = replies.groupBy(*ITEM_TEXT).agg(F.count("*").alias("n_requests"), newest.alias("last_error"))
    asked = asked.join(latest_item_grades(replies).select(*ITEM_TEXT, "is_fallback"), ITEM_TEXT)
    sold = lines.groupBy("item_id").agg(exact_sum(F.col("gross_revenue")).alias("revenue"))
    own = items.join(sold, "item_id", "left").groupBy(*ITEM_TEXT).agg(F.coalesce(exact_sum(F.col("revenue")), F.lit(0.0)).alias("revenue"))
    return own.join(asked, ITEM_TEXT, "left").where(F.coalesce("is_fallback", F.lit(True))).select(
        *ITEM_TEXT, F.coalesce("n_requests", F.lit(0)).alias("n_requests"), "last_error", "revenue")


def grade_label_conflicts(labels: DataFrame) -> DataFrame:
    """Items whose hand labels disagree: their distinct grades and labelled rows."""
    agg = labels.groupBy(*ITEM_TEXT).agg(
        F.array_sort(F.collect_set("nutri_score")).alias("grades"),
        F.count("nutri_score").alias("n_labels"))
    return agg.where(F.size("grades") >= 2)


def price_margin_by_grade(graded_items: DataFrame) -> DataFrame:
    return graded_items.groupBy("nutri_score").agg(
        F.count(F.lit(1)).alias("n_items"), exact_mean(F.col("price")).alias("avg_price"),
        exact_mean(F.col("margin")).alias("avg_margin"), exact_mean(F.col("est_cost")).alias("avg_est_cost"))


def grade_price_gap_by_category(graded_items: DataFrame) -> DataFrame:
    healthy = F.col("nutri_score").isin("A", "B")
    unhealthy = F.col("nutri_score").isin("D", "E")
    agg = graded_items.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_if(healthy).alias("n_healthy"), F.count_if(unhealthy).alias("n_unhealthy"),
        exact_mean(F.when(healthy, F.col("price"))).alias("healthy_avg_price"),
        exact_mean(F.when(unhealthy, F.col("price"))).alias("unhealthy_avg_price"))
    return agg.withColumn("gap", F.col("healthy_avg_price") - F.col("unhealthy_avg_price"))


# -- caller-supplied scorers ---------------------------------------------------

ReplyScorer = Callable[[pd.DataFrame], pd.Series]
"""Takes a batch with item_name, category, sub_category; returns the raw reply per row
(None for a failed call). Called once per distinct item."""

def prompt_for(item_name, category, sub_category, best=A_WORDS, worst=E_WORDS) -> str:
    """Ask for one item's grade, with the keyword rules of the offline scorer as guidance."""
    known = {"name": item_name, "menu section": " / ".join(x for x in (category, sub_category) if x)}
    facts = "; ".join(f"{key}: {value}" for key, value in known.items() if value)
    return (f"A canteen labels its menu with letters, where A marks the most wholesome food and E the least.\n"
            f"Words that point to A: {', '.join(best)}.\nWords that point to E: {', '.join(worst)}.\n"
            f"Menu entry - {facts}\nReply with its letter and nothing else.")


def completion_scorer(complete: Callable[[str], str], prompt: Callable[..., str] = prompt_for) -> ReplyScorer:
    """Wrap a text-completion function (for example a hosted model client) as a
    scorer; ``prompt`` makes the question from name, category and sub-category.
    A call that raises gives None, which later becomes the fallback grade."""
    def score(batch: pd.DataFrame) -> pd.Series:
        out = []
        for name, cat, sub in zip(batch["item_name"], batch["category"], batch["sub_category"]):
            try:
                out.append(complete(prompt(name, cat, sub)))
            except Exception:
                out.append(None)
        return pd.Series(out, index=batch.index, dtype=object)
    return score


def keyword_scorer(batch: pd.DataFrame) -> pd.Series:
    """Offline stand-in for a model: answers each item with its rubric keyword grade."""
    import re
    e, a = set(E_WORDS), set(A_WORDS)

    def grade(name, cat, sub):
        text = " ".join(x if isinstance(x, str) else "" for x in (name, cat, sub)).lower()
        found = set(w for w in re.split(r"[^\w]+|_", text) if w)
        return "E" if found & e else ("A" if found & a else FALLBACK_GRADE)

    return pd.Series([grade(*t) for t in zip(batch["item_name"], batch["category"],
                                              batch["sub_category"])],
                     index=batch.index, dtype=object)


_REPLY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ITEM_TEXT]
                             + [T.StructField("reply", T.StringType())])


def score_distinct_items(items: DataFrame, scorer: ReplyScorer,
                         max_concurrent: int | None = None) -> DataFrame:
    """Score each distinct (item_name, category, sub_category) once.

    The scorer runs inside ``mapInPandas`` tasks, one task per partition, so
    ``max_concurrent`` partitions cap the calls in flight (a hosted model's
    rate limit). The result is replies per distinct item; validate and
    materialise it before joining it back, because a remote scorer is neither
    free nor repeatable.
    """
    distinct = items.select(*ITEM_TEXT).distinct()
    if max_concurrent:
        distinct = distinct.repartition(max_concurrent, *ITEM_TEXT)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            replies = scorer(batch)
            yield batch.assign(reply=list(replies))

    return distinct.mapInPandas(run, _REPLY_SCHEMA)


def graded_from_replies(replies: DataFrame) -> DataFrame:
    g = valid_grade(F.col("reply"))
    return replies.select(*ITEM_TEXT, F.coalesce(g, F.lit(FALLBACK_GRADE)).alias("nutri_score"),
                          g.isNull().alias("is_fallback"))
