"""Hand-checked results on a 17-line input with the awkward cases."""

import os

import pytest

from fixtures import write_fixture_tables
from tillroll.plans import etl, landing, market_basket as mb, reports


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch):
    return write_fixture_tables(spark, os.path.join(scratch, "golden"))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dedupe_audit(spark, fixture_dir):
    a = etl.dedupe_audit(spark, fixture_dir).first()
    assert (a.rows_before, a.rows_after, a.rows_removed) == (17, 15, 2)
    assert a.revenue_before == pytest.approx(66.0) and a.revenue_after == pytest.approx(55.0)


def test_clean_lines_votes_and_keys(spark, fixture_dir):
    clean = etl.clean_pos_lines(spark, fixture_dir)
    burger = clean.where("check_id = 101 and item_name = 'Burger'").collect()
    assert len(burger) == 1
    b = burger[0]
    # Accent duplicate folds into one key; max revenue; tied votes go to the smaller value.
    assert (b.gross_revenue, b.category, b.day_part, b.group) == (6.0, "Food > Entree", "Breakfast", "Grill")
    assert b.has_beverage is True and str(b.ts) == "2024-01-02 12:00:00"
    cookie = clean.where("check_id = 110").first()
    assert cookie.category_key == "nan" and cookie.category is None and cookie.category_main is None
    assert clean.where("check_id = 107").count() == 0      # NULL site is dropped
    assert clean.where("check_id = 108").first().ts is None  # unparseable time


def test_dim_items(spark, fixture_dir):
    got = rows(etl.build_dim_items(spark, fixture_dir).orderBy("item_id"),
               "item_id", "item_name", "group", "category", "sub_category", "price",
               "item_cost_center", "margin", "category_id", "est_cost")
    expected = [
        (1, "Burger", "Grill", "Food", "Entree", 6.0, "A", 0.4, 1, 3.6),
        (2, "Chips", "Chips", "Snacks", "Chips", 1.5, "A", 0.3, 3, 1.05),
        (3, "Cola", "Drinks", "Beverage", "Soda", 2.0, "A", 0.6, 2, 0.8),
        (4, "Cola", "Drinks", "Beverage", "Soda", 2.5, "B", 0.6, 4, 1.0),
        (5, "Mug", "Gift", "Retail", "Retail", 8.0, "A", 0.0, 5, 0.0),
        (6, "Wrap - Veg", "Deli", "Food", "Entree > Cold", 5.0, "B", 0.0, 0, 0.0),
    ]
    assert [r[:5] + (pytest.approx(r[5]),) + r[6:7] + (pytest.approx(r[7]), r[8], pytest.approx(r[9]))
            for r in expected] == got


def test_fact_transactions(spark, fixture_dir):
    got = rows(etl.build_fact_transactions(spark, fixture_dir).orderBy("transaction_id"),
               "transaction_id", "check_id", "total_amount", "num_items", "top_group",
               "has_beverage", "day_part")
    assert got == [
        (1, 101, 8.0, 2, "Drinks", True, "Breakfast"),
        (2, 102, 15.5, 3, "Chips", True, "Lunch"),
        (3, 103, 6.0, 1, "Grill", False, "Lunch"),
        (4, 104, 5.0, 1, "Drinks", True, "Lunch"),
        (5, 105, 7.5, 2, "Deli", True, "Dinner"),
        (6, 106, 2.0, 2, "Chips", True, "Breakfast"),
        (7, 108, -6.0, 1, "Grill", False, "Lunch"),
        (8, 109, 16.0, 2, "Gift", False, "Lunch"),
        (9, 110, 1.0, 1, "Misc", False, "Lunch"),
    ]


def test_fact_line_items(spark, fixture_dir):
    got = rows(etl.build_fact_line_items(spark, fixture_dir).orderBy("line_item_id"),
               "line_item_id", "transaction_id", "item_id", "gross_revenue", "price",
               "est_cost", "est_profit", "quantity")
    expected = [
        (1, 1, 1, 6.0, 6.0, 3.6, 2.4, 1), (2, 1, 3, 2.0, 2.0, 0.8, 1.2, 1),
        (3, 2, 1, 12.0, 6.0, 7.2, 4.8, 2), (4, 2, 2, 1.5, 1.5, 1.05, 0.45, 1),
        (5, 2, 3, 2.0, 2.0, 0.8, 1.2, 1), (6, 3, 1, 6.0, 6.0, 3.6, 2.4, 1),
        (7, 4, 3, 5.0, 2.0, 2.0, 3.0, 2), (8, 5, 4, 2.5, 2.5, 1.0, 1.5, 1),
        (9, 5, 6, 5.0, 5.0, 5.0, 0.0, 1), (10, 6, 2, 2.0, 1.5, 1.4, 0.6, 1),
        (11, 6, 0, 0.0, None, 0.0, 0.0, 0), (12, 7, 1, -6.0, 6.0, -3.6, -2.4, -1),
        (13, 8, 5, 8.0, 8.0, 8.0, 0.0, 1), (14, 8, 5, 8.0, 8.0, 8.0, 0.0, 1),
        (15, 9, 0, 1.0, None, 0.0, 0.0, 0),
    ]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3] and g[7] == e[7], (g, e)
        assert g[4] == (None if e[4] is None else pytest.approx(e[4]))
        assert g[3] == pytest.approx(e[3]) and g[5] == pytest.approx(e[5]) and g[6] == pytest.approx(e[6])


def test_quantity_audit_counts_before_rounding(spark, fixture_dir):
    a = etl.quantity_audit(spark, fixture_dir).first()
    assert (a.positive_lines, a.whole_after_rounding, a.whole_before_rounding) == (13, 13, 10)


def test_pairs_and_lift(spark, fixture_dir):
    top = rows(mb.top_pairs(spark, fixture_dir), "rank", "item_a", "item_b", "frequency")
    assert top == [(1, "Burger", "Cola", 2), (2, "Burger", "Chips", 1), (3, "Chips", "Cola", 1),
                   (4, "Cola", "Wrap - Veg", 1)]
    revenue = dict(((r.item_a, r.item_b), r.total_revenue) for r in mb.pair_revenue(spark, fixture_dir).collect())
    assert revenue == {("Burger", "Cola"): pytest.approx(22.0), ("Burger", "Chips"): pytest.approx(13.5),
                       ("Chips", "Cola"): pytest.approx(3.5), ("Cola", "Wrap - Veg"): pytest.approx(7.5)}
    same = rows(mb.same_site_pairs(spark, fixture_dir), "cost_center", "item_a", "item_b")
    assert same == [("A", "Burger", "Chips"), ("B", "Cola", "Wrap - Veg")]
    lifts = dict(((r.item_a, r.item_b), r.total_lift) for r in mb.combo_lift(spark, fixture_dir).collect())
    assert lifts[("Burger", "Cola")] == pytest.approx(2.55)
    assert lifts[("Burger", "Chips")] == pytest.approx(1.65)
    assert lifts[("Chips", "Cola")] == pytest.approx(0.9)
    assert lifts[("Cola", "Wrap - Veg")] == pytest.approx(0.0)
    assert mb.overall_lift(spark, fixture_dir).first().overall_lift == pytest.approx(5.10)
    totals = dict(rows(mb.scenario_totals(spark, fixture_dir), "scenario", "total_lift"))
    assert totals == {"Low": pytest.approx(3.1212), "Base": pytest.approx(5.202),
                      "High": pytest.approx(8.3232)}


def test_items_in_multi_and_solo(spark, fixture_dir):
    multi = {r.item: (r.cost_center, r.frequency, r.total_revenue)
             for r in mb.item_revenue_in_multi(spark, fixture_dir).collect()}
    assert multi == {"Burger": ("A", 2, pytest.approx(18.0)), "Chips": ("A", 1, pytest.approx(1.5)),
                     "Cola": ("B", 3, pytest.approx(6.5)), "Mug": ("A", 1, pytest.approx(16.0)),
                     "Wrap - Veg": ("B", 1, pytest.approx(5.0))}
    solo = dict(rows(mb.solo_counts(spark, fixture_dir), "item", "single_frequency"))
    assert solo == {"Burger": 2, "Chips": 1, "Cola": 1}
    profit = dict(rows(mb.unit_profit(spark, fixture_dir), "item_name", "unit_profit"))
    assert profit["Cola"] == pytest.approx(1.35) and profit["Burger"] == pytest.approx(2.4)


def test_staging_keeps_every_line(spark, fixture_dir):
    lines = landing.staging_line_items(spark, fixture_dir).orderBy("line_item_id").collect()
    assert len(lines) == 17 and lines[0].idx == 0 and lines[0].check_id == "101"
    wrap = lines[9]
    assert (wrap.group, wrap.item_name, wrap.category, wrap.sub_category) == ("Deli", "Wrap - Veg", "Food ", " Cold")
    assert lines[13].timestamp is None


def test_header_names_and_ingest(spark, fixture_dir):
    names = [r.column_name for r in landing.normalize_export_headers(spark, fixture_dir).orderBy("position").collect()]
    assert names == ["check_id", "item_name", "date", "sale_time_exact", "is_beverage_on_check",
                     "cost_center", "category", "day_part", "gross_revenue"]
    assert landing.ingest_pos_exports(spark, fixture_dir).count() == 17


def test_refunds_and_menu_ranks(spark, fixture_dir):
    refunds = rows(reports.refund_summary(spark, fixture_dir), "cost_center", "item_name", "refund_lines")
    assert refunds == [("A", "Burger", 1)]
    ranks = {r.item_id: (r.units, r.rank_units) for r in reports.menu_ranking(spark, fixture_dir).collect()}
    # Site A: Cola 4 units, Burger 3, Chips and Mug 2 each (a tie shares rank 3).
    assert ranks[3] == (4, 1) and ranks[1] == (3, 2) and ranks[2] == (2, 3) and ranks[5] == (2, 3)
