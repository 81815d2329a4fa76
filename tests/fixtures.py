"""Small hand-built input tables with the awkward cases the jobs must handle:
accent duplicates, tied votes, refunds, an unparseable time, a NULL key, a
NULL category, zero-priced promos, one name sold at two sites."""

from __future__ import annotations

import os
from datetime import date, datetime

from tillroll import schemas

POS_ROWS = [
    # src_row, check_id, date, time, item_name, category, cost_center, day_part, flag, revenue
    (1, 101, "2024-01-02", "12:00:00", "Grill - Burger", "Food > Entrée", "A", "Lunch", "Yes", 6.00),
    (2, 101, "2024-01-02", "12:00:00", "Grill - Burger", "Food > Entree", "A", "Breakfast", "Yes", 5.00),
    (3, 101, "2024-01-02", "11:59:00", "Drinks - Cola", "Beverage > Soda", "A", "Lunch", "Yes", 2.00),
    (4, 102, "2024-01-02", "12:10:00", "Grill - Burger", "Food > Entree", "A", "Lunch", " yes ", 12.00),
    (5, 102, "2024-01-02", "12:10:00", "Drinks - Cola", "Beverage > Soda", "A", "Lunch", " yes ", 2.00),
    (6, 102, "2024-01-02", "12:10:00", "Chips", "Snacks > Chips", "A", "Lunch", " yes ", 1.50),
    (7, 103, "2024-01-02", "12:20:00", "Grill - Burger", "Food > Entree", "A", "Lunch", "No", 6.00),
    (8, 104, "2024-01-02", "12:30:00", "Drinks - Cola", "Beverage > Soda", "A", "Lunch", "Yes", 5.00),
    (9, 105, "2024-01-03", "18:00:00", "Drinks - Cola", "Beverage > Soda", "B", "Dinner", "Yes", 2.50),
    (10, 105, "2024-01-03", "18:00:00", "Deli - Wrap - Veg", "Food > Entree > Cold", "B", "Dinner", "Yes", 5.00),
    (11, 106, "2024-01-03", "08:00:00", "Promo - Water", "Beverage > Water", "A", "Breakfast", "Yes", 0.00),
    (12, 106, "2024-01-03", "08:00:00", "Chips", "Snacks > Chips", "A", "Breakfast", "Yes", 2.00),
    (13, 107, "2024-01-03", "12:00:00", "Grill - Burger", "Food > Entree", None, "Lunch", "No", 6.00),
    (14, 108, "2024-01-03", "bad", "Grill - Burger", "Food > Entree", "A", "Lunch", "No", -6.00),
    (15, 109, "2024-01-03", "15:00:00", "Gift - Mug", "Retail", "A", "Lunch", "No", 8.00),
    (16, 109, "2024-01-03", "15:01:00", "Gift - Mug", "Retail", "A", "Lunch", "No", 8.00),
    (17, 110, "2024-01-03", "15:30:00", "Misc - Cookie", None, "A", "Lunch", "No", 1.00),
]

CATEGORY_ROWS = [
    (1, "Food", "Entree", "A", "Food"),
    (2, "Beverage", "Soda", "A", "Beverage"),
    (3, "Snacks", "Chips", "A", "Snacks"),
    (4, "Beverage", "Soda", "B", "Beverage"),
    (5, "Retail", "Retail", "A", "Other"),
]

EXPORT_ROWS = [
    (1, "fixture.xlsx", "A", "POS", date(2024, 1, 1), date(2024, 1, 31),
     datetime(2024, 2, 1, 6, 0), 17,
     ["Check ID", "Item Name", "Date", "Sale Time - Exact", "Is Beverage on Check?",
      "Cost Center", "Category", "Day Part", "Gross Revenue"]),
]


def write_fixture_tables(spark, folder: str) -> str:
    """Write the fixture as the parquet input tables of a landing folder."""
    lines = [(r[0], "fixture.xlsx", r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9])
             for r in POS_ROWS]
    spark.createDataFrame(lines, schemas.POS_LINES).coalesce(1).write.parquet(
        os.path.join(folder, "pos_lines.parquet"))
    spark.createDataFrame(CATEGORY_ROWS, schemas.POS_CATEGORIES).coalesce(1).write.parquet(
        os.path.join(folder, "pos_categories.parquet"))
    spark.createDataFrame(EXPORT_ROWS, schemas.EXPORT_FILES).coalesce(1).write.parquet(
        os.path.join(folder, "export_files.parquet"))
    spark.createDataFrame([], schemas.GRADE_REPLIES).write.parquet(
        os.path.join(folder, "grade_replies.parquet"))
    spark.createDataFrame([], schemas.GRADE_LABELS).write.parquet(
        os.path.join(folder, "grade_labels.parquet"))
    return folder
