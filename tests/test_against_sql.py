"""Every job that has a SQL statement gives the same rows as DuckDB running it
over the same input tables."""

import os

import pytest

from compare import compare_frames, duckdb_for
from tillroll.plans import (etl, etl_sql, grading, grading_sql, incremental, landing, landing_sql,
                            market_basket, market_basket_sql, menus, menus_sql, reports, reports_sql)
from tillroll.streaming import pos_streams, pos_streams_sql

CASES = [
    (etl.clean_pos_lines, etl_sql.CLEAN_POS_LINES_SQL),
    (etl.dedupe_audit, etl_sql.DEDUPE_AUDIT_SQL),
    (etl.build_dim_categories, etl_sql.DIM_CATEGORIES_SQL),
    (etl.build_dim_items, etl_sql.DIM_ITEMS_SQL),
    (etl.build_fact_transactions, etl_sql.FACT_TRANSACTIONS_SQL),
    (etl.build_fact_visits, etl_sql.FACT_VISITS_SQL),
    (etl.build_fact_line_items, etl_sql.FACT_LINE_ITEMS_SQL),
    (etl.quantity_audit, etl_sql.QUANTITY_AUDIT_SQL),
    (market_basket.basket_lists, market_basket_sql.BASKET_LISTS_SQL),
    (market_basket.pair_counts, market_basket_sql.PAIR_COUNTS_SQL),
    (market_basket.top_pairs, market_basket_sql.TOP_PAIRS_SQL),
    (market_basket.top_items_in_multi, market_basket_sql.TOP_ITEMS_IN_MULTI_SQL),
    (market_basket.single_baskets, market_basket_sql.SINGLE_BASKETS_SQL),
    (market_basket.pair_members, market_basket_sql.PAIR_MEMBERS_SQL),
    (market_basket.solo_counts, market_basket_sql.SOLO_COUNTS_SQL),
    (market_basket.basket_item_revenue, market_basket_sql.BASKET_ITEM_REVENUE_SQL),
    (market_basket.basket_pair_revenue, market_basket_sql.BASKET_PAIR_REVENUE_SQL),
    (market_basket.pair_revenue, market_basket_sql.PAIR_REVENUE_SQL),
    (market_basket.item_site, market_basket_sql.ITEM_SITE_SQL),
    (market_basket.same_site_pairs, market_basket_sql.SAME_SITE_PAIRS_SQL),
    (market_basket.item_revenue_in_multi, market_basket_sql.ITEM_REVENUE_IN_MULTI_SQL),
    (market_basket.unit_profit, market_basket_sql.UNIT_PROFIT_SQL),
    (market_basket.combo_lift, market_basket_sql.COMBO_LIFT_SQL),
    (market_basket.overall_lift, market_basket_sql.OVERALL_LIFT_SQL),
    (market_basket.lift_scenarios, market_basket_sql.LIFT_SCENARIOS_SQL),
    (market_basket.scenario_totals, market_basket_sql.SCENARIO_TOTALS_SQL),
    (market_basket.lift_scenarios_full_scope, market_basket_sql.LIFT_SCENARIOS_FULL_SCOPE_SQL),
    (market_basket.combo_break_even, market_basket_sql.COMBO_BREAK_EVEN_SQL),
    (menus.harmonize_site_menus, menus_sql.HARMONIZE_SITE_MENUS_SQL),
    (menus.price_change_response, menus_sql.PRICE_CHANGE_RESPONSE_SQL),
    (menus.healthy_price_plan, menus_sql.HEALTHY_PRICE_PLAN_SQL),
    (grading.rule_grade_items, grading_sql.RULE_GRADE_ITEMS_SQL),
    (grading.validate_grade_replies, grading_sql.VALIDATE_GRADE_REPLIES_SQL),
    (grading.latest_item_grades, grading_sql.LATEST_ITEM_GRADES_SQL),
    (grading.model_grade_backlog, grading_sql.MODEL_GRADE_BACKLOG_SQL),
    (grading.grade_label_conflicts, grading_sql.GRADE_LABEL_CONFLICTS_SQL),
    (grading.price_margin_by_grade, grading_sql.PRICE_MARGIN_BY_GRADE_SQL),
    (grading.grade_price_gap_by_category, grading_sql.GRADE_PRICE_GAP_BY_CATEGORY_SQL),
    (grading.publish_graded_items, grading_sql.PUBLISH_GRADED_ITEMS_SQL),
    (reports.sales_by_hour, reports_sql.SALES_BY_HOUR_SQL),
    (reports.sales_by_day_part, reports_sql.SALES_BY_DAY_PART_SQL),
    (reports.sales_by_month, reports_sql.SALES_BY_MONTH_SQL),
    (reports.sales_by_weekday, reports_sql.SALES_BY_WEEKDAY_SQL),
    (reports.site_kpis, reports_sql.SITE_KPIS_SQL),
    (reports.site_monthly_growth, reports_sql.SITE_MONTHLY_GROWTH_SQL),
    (reports.product_mix_by_site, reports_sql.PRODUCT_MIX_BY_SITE_SQL),
    (reports.menu_ranking, reports_sql.MENU_RANKING_SQL),
    (reports.refund_summary, reports_sql.REFUND_SUMMARY_SQL),
    (reports.beverage_attach_rate, reports_sql.BEVERAGE_ATTACH_RATE_SQL),
    (reports.basket_size_distribution, reports_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (reports.item_price_history, reports_sql.ITEM_PRICE_HISTORY_SQL),
    (reports.items_without_category, reports_sql.ITEMS_WITHOUT_CATEGORY_SQL),
    (reports.unmatched_lines_report, reports_sql.UNMATCHED_LINES_REPORT_SQL),
    (reports.check_id_reuse_audit, reports_sql.CHECK_ID_REUSE_AUDIT_SQL),
    (reports.item_name_variants, reports_sql.ITEM_NAME_VARIANTS_SQL),
    (reports.validate_category_sheet, reports_sql.VALIDATE_CATEGORY_SHEET_SQL),
    (reports.healthy_share_by_site, reports_sql.HEALTHY_SHARE_BY_SITE_SQL),
    (reports.item_mix_by_day_part, reports_sql.ITEM_MIX_BY_DAY_PART_SQL),
    (landing.normalize_export_headers, landing_sql.NORMALIZE_EXPORT_HEADERS_SQL),
    (landing.ingest_pos_exports, landing_sql.INGEST_POS_EXPORTS_SQL),
    (landing.reconcile_export_files, landing_sql.RECONCILE_EXPORT_FILES_SQL),
    (landing.rejected_export_files, landing_sql.REJECTED_EXPORT_FILES_SQL),
    (landing.late_arriving_lines, landing_sql.LATE_ARRIVING_LINES_SQL),
    (landing.quarantine_invalid_lines, landing_sql.QUARANTINE_INVALID_LINES_SQL),
    (landing.staging_line_items, landing_sql.STAGING_LINE_ITEMS_SQL),
    (landing.staging_transactions, landing_sql.STAGING_TRANSACTIONS_SQL),
    (landing.staging_items, landing_sql.STAGING_ITEMS_SQL),
    (landing.staging_categories, landing_sql.STAGING_CATEGORIES_SQL),
    (landing.load_star_schema, landing_sql.LOAD_STAR_SCHEMA_SQL),
    (landing.export_bi_reports, landing_sql.EXPORT_BI_REPORTS_SQL),
    (incremental.incremental_pos_merge, etl_sql.CLEAN_POS_LINES_SQL),
    (pos_streams.stream_clean_lines, pos_streams_sql.STREAM_CLEAN_LINES_SQL),
    (pos_streams.stream_site_hourly_revenue, pos_streams_sql.STREAM_SITE_HOURLY_REVENUE_SQL),
    (pos_streams.stream_pair_counts, pos_streams_sql.STREAM_PAIR_COUNTS_SQL),
]

# The odd copy holds NULLs, repeated rows and repeated keys; sf0.001 is clean-ish and small.
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = os.path.join(data_root, dataset)
    expected = duckdb_for(tables_dir).sql(sql).df()
    compare_frames(job(spark, tables_dir), expected)
