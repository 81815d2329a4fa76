"""Declared schemas of the inputs and of the star schema.

Inputs are always read with these schemas, never inferred, so a drifted export
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

POS_LINES = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("sale_time_exact", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("day_part", T.StringType()),
    T.StructField("is_beverage_on_check", T.StringType()),
    T.StructField("gross_revenue", T.DoubleType()),
])

EXPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
])

POS_CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("cat_level1", T.StringType()),
    T.StructField("cat_level2", T.StringType()),
    T.StructField("cat_cost_center", T.StringType()),
    T.StructField("margin_group", T.StringType()),
])

GRADE_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

GRADE_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("nutri_score", T.StringType()),
    T.StructField("labeler", T.StringType()),
    T.StructField("labeled_at", T.TimestampNTZType()),
])

INPUTS = {
    "pos_lines": POS_LINES,
    "export_files": EXPORT_FILES,
    "pos_categories": POS_CATEGORIES,
    "grade_replies": GRADE_REPLIES,
    "grade_labels": GRADE_LABELS,
}

# Column order of the cleaned, deduplicated lines.
CLEAN_LINE_COLUMNS = [
    "check_id", "item_name", "group", "date", "sale_time_exact", "beverage_flag_raw",
    "cost_center", "category_key", "category", "category_main", "sub_category",
    "day_part", "gross_revenue", "ts", "has_beverage",
]

# Key of a cleaned line: the deduplication key, in id order.
LINE_KEY = ["check_id", "item_name", "date", "sale_time_exact", "beverage_flag_raw",
            "cost_center", "category_key"]

# Key of an item variant, in id order.
ITEM_KEY = ["item_name", "group", "category_main", "sub_category", "cost_center"]

DIM_ITEMS_COLUMNS = [
    "item_id", "item_name", "group", "category", "sub_category", "price", "item_cost_center",
    "cat_level1", "cat_level2", "cat_cost_center", "margin", "category_id", "est_cost",
]

FACT_TRANSACTIONS_COLUMNS = [
    "transaction_id", "check_id", "timestamp", "total_amount", "num_items",
    "transaction_cost_center", "top_group", "has_beverage", "day_part",
]

FACT_LINE_ITEMS_COLUMNS = [
    "line_item_id", "transaction_id", "item_id", "gross_revenue", "margin", "price",
    "est_cost", "est_profit", "quantity",
]
