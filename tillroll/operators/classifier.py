"""Learn nutrition grades from hand labels and predict one for every item.

The hand-label sheet is a small curated table; the model is a Spark ML
pipeline (word and word-pair counts hashed into features, multinomial naive
Bayes) trained on it and applied to the item dimension in parallel. Naive Bayes
fits in one counting pass, so training is a single job and its counts do not
depend on row order. Labels with ``label_id % 5 == 0`` are held out for
measuring agreement.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.grading import GRADES, item_text

HOLD_OUT_MODULUS = 5


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", item_text(F.col("item_name"), F.col("category"),
                                            F.col("sub_category")))


def training_rows(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("nutri_score").isin(*GRADES)
                        & (F.col("label_id") % HOLD_OUT_MODULUS != 0))


def held_out_rows(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("nutri_score").isin(*GRADES)
                        & (F.col("label_id") % HOLD_OUT_MODULUS == 0))


def fit_grade_model(labels: DataFrame) -> PipelineModel:
    """Fit on the non-held-out labels (the label sheet is small and fixed)."""
    grade_index = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("nutri_score")) - 1
    train = _with_text(training_rows(labels)).withColumn("label", grade_index.cast("double"))
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+",
                       gaps=True, toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=1 << 16),
        HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=1 << 16),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_grades(model: PipelineModel, items: DataFrame) -> DataFrame:
    """item_id and a predicted grade A..E (never NULL) for every item."""
    scored = model.transform(_with_text(items))
    grade = F.element_at(F.array(*[F.lit(g) for g in GRADES]),
                         F.col("prediction").cast("int") + 1)
    return scored.select("item_id", grade.alias("nutri_score"))


def held_out_agreement(model: PipelineModel, labels: DataFrame, items: DataFrame) -> DataFrame:
    """Share of (held-out label, item with the same name and categories) pairs
    where the prediction equals the label."""
    preds = predict_grades(model, items).join(items.select("item_id", "item_name", "category",
                                                           "sub_category"), "item_id")
    held = held_out_rows(labels).select("item_name", "category", "sub_category",
                                        F.col("nutri_score").alias("label"))
    pairs = preds.join(held, ["item_name", "category", "sub_category"])
    return pairs.agg(F.count(F.lit(1)).alias("pairs"),
                     F.count_if(F.col("nutri_score") == F.col("label")).alias("agreeing"),
                     F.try_divide(F.count_if(F.col("nutri_score") == F.col("label")),
                                  F.count(F.lit(1))).alias("agreement"))
