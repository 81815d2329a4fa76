"""SQL statements of the landing and staging jobs, written for DuckDB over the input tables."""

from tillroll.plans.etl_sql import DIM_CATEGORIES_SQL, DIM_ITEMS_SQL, FACT_LINE_ITEMS_SQL, \
    FACT_TRANSACTIONS_SQL

# Header normalisation: strip, lower, ' ' and '-' to '_', one '___' pass, one '__'
# pass, drop characters outside a-z, 0-9 and '_'.
_HEADER_NAME = r"""regexp_replace(replace(replace(replace(replace(lower(
  regexp_replace(h, '^\s+|\s+$', '', 'g')), ' ', '_'), '-', '_'), '___', '_'), '__', '_'),
  '[^a-z0-9_]', '', 'g')"""

NORMALIZE_EXPORT_HEADERS_SQL = f"""
WITH e AS (
  SELECT file_id, generate_subscripts(headers, 1)::INTEGER AS position, unnest(headers) AS h
  FROM export_files),
n AS (SELECT file_id, position, h AS raw_header, {_HEADER_NAME} AS column_name FROM e)
SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides FROM n
"""

INGEST_POS_EXPORTS_SQL = f"""
WITH names AS (
  SELECT file_id, list({_HEADER_NAME}) AS cols
  FROM (SELECT file_id, unnest(headers) AS h FROM export_files) GROUP BY file_id),
ok AS (
  SELECT f.file_id, f.src_file FROM export_files f JOIN names USING (file_id)
  WHERE f.sheet_name = 'POS'
    AND list_has_all(names.cols, ['check_id', 'item_name', 'date', 'sale_time_exact',
        'is_beverage_on_check', 'cost_center', 'category', 'day_part', 'gross_revenue']))
SELECT l.src_row, ok.file_id, l.src_file, l.check_id, l.date, l.sale_time_exact, l.item_name,
  l.category, l.cost_center, l.day_part, l.is_beverage_on_check,
  CASE WHEN isnan(l.gross_revenue) THEN NULL ELSE l.gross_revenue END AS gross_revenue
FROM pos_lines l JOIN ok USING (src_file)
"""

REJECTED_EXPORT_FILES_SQL = f"""
WITH names AS (
  SELECT file_id, list({_HEADER_NAME}) AS cols
  FROM (SELECT file_id, unnest(headers) AS h FROM export_files) GROUP BY file_id),
req AS (SELECT ['check_id', 'item_name', 'date', 'sale_time_exact', 'is_beverage_on_check',
                'cost_center', 'category', 'day_part', 'gross_revenue'] AS r),
checks AS (
  SELECT f.file_id, f.src_file, f.sheet_name,
    list_filter((SELECT r FROM req), lambda x: NOT list_contains(coalesce(n.cols, []), x)) AS missing
  FROM export_files f LEFT JOIN names n USING (file_id))
SELECT file_id, src_file,
  CASE WHEN sheet_name IS NULL OR sheet_name <> 'POS' THEN 'sheet_name: ' || coalesce(sheet_name, 'NULL')
       ELSE 'missing columns: ' || array_to_string(missing, ', ') END AS reason
FROM checks
WHERE sheet_name IS NULL OR sheet_name <> 'POS' OR len(missing) > 0
"""

RECONCILE_EXPORT_FILES_SQL = """
WITH a AS (SELECT src_file, count(*) AS n FROM pos_lines GROUP BY src_file)
SELECT f.file_id, f.src_file, f.declared_rows, coalesce(a.n, 0) AS actual_rows,
  coalesce(a.n, 0) - f.declared_rows AS difference,
  CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
       WHEN coalesce(a.n, 0) = f.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM export_files f LEFT JOIN a USING (src_file)
"""

LATE_ARRIVING_LINES_SQL = r"""
WITH d AS (
  SELECT src_file, try_strptime(date, '%Y-%m-%d')::DATE AS d FROM pos_lines
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')),
l AS (
  SELECT f.src_file, count(*) AS n, min(d.d) AS earliest
  FROM export_files f JOIN d ON d.src_file = f.src_file
  WHERE d.d < f.period_start GROUP BY f.src_file)
SELECT f.file_id, f.src_file, f.period_start, coalesce(l.n, 0) AS late_rows,
  l.earliest AS earliest_late_date, (f.period_start - l.earliest)::INTEGER AS max_days_late
FROM export_files f LEFT JOIN l USING (src_file)
"""

QUARANTINE_INVALID_LINES_SQL = r"""
SELECT src_row, src_file, reason FROM (
  SELECT src_row, src_file,
    CASE
      WHEN check_id IS NULL OR item_name IS NULL OR date IS NULL OR sale_time_exact IS NULL
        OR is_beverage_on_check IS NULL OR cost_center IS NULL THEN 'null_key'
      WHEN NOT regexp_full_match(date || ' ' || sale_time_exact,
                                 '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d(:[0-5]\d)?')
        OR try_strptime(date || ' ' || sale_time_exact,
                        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NULL THEN 'bad_timestamp'
      WHEN gross_revenue IS NULL OR isnan(gross_revenue) THEN 'bad_revenue'
    END AS reason
  FROM pos_lines) WHERE reason IS NOT NULL
"""

STAGING_LINE_ITEMS_SQL = r"""
SELECT row_number() OVER (ORDER BY src_row) - 1 AS idx,
  row_number() OVER (ORDER BY src_row) AS line_item_id,
  check_id::VARCHAR AS check_id,
  CASE WHEN strpos(item_name, ' - ') > 0
       THEN substr(item_name, strpos(item_name, ' - ') + 3) ELSE item_name END AS item_name,
  CASE WHEN strpos(item_name, ' - ') > 0
       THEN substr(item_name, 1, strpos(item_name, ' - ') - 1) ELSE item_name END AS "group",
  split_part(category, '>', 1) AS category,
  CASE WHEN category IS NULL THEN NULL ELSE string_split(category, '>')[-1] END AS sub_category,
  CASE WHEN regexp_full_match(date || ' ' || sale_time_exact, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d')
       THEN try_strptime(date || ' ' || sale_time_exact, '%Y-%m-%d %H:%M:%S') END AS "timestamp",
  coalesce(lower(regexp_replace(is_beverage_on_check, '^\s+|\s+$', '', 'g')) = 'yes', false)
    AS is_beverage_on_check,
  cost_center, day_part,
  CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue
FROM pos_lines
"""

STAGING_TRANSACTIONS_SQL = f"""
WITH l AS ({STAGING_LINE_ITEMS_SQL}),
g AS (
  SELECT check_id, "group" AS v, count(*) AS n FROM l WHERE "group" IS NOT NULL GROUP BY ALL),
gm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY n DESC, v) r
                      FROM g) WHERE r = 1),
t AS (
  SELECT check_id,
    arg_min("timestamp", line_item_id) FILTER (WHERE "timestamp" IS NOT NULL) AS "timestamp",
    coalesce(sum(gross_revenue), 0)::DOUBLE AS total_amount, count(item_name) AS num_items,
    arg_min(cost_center, line_item_id) FILTER (WHERE cost_center IS NOT NULL) AS cost_center,
    arg_min(day_part, line_item_id) FILTER (WHERE day_part IS NOT NULL) AS day_part,
    arg_min(is_beverage_on_check, line_item_id) AS is_beverage_on_check
  FROM l GROUP BY check_id)
SELECT row_number() OVER (ORDER BY t.check_id) - 1 AS idx, t.check_id, "timestamp", total_amount,
  num_items, cost_center, day_part, gm.v AS top_group, is_beverage_on_check
FROM t LEFT JOIN gm USING (check_id)
"""

STAGING_ITEMS_SQL = f"""
WITH d AS (
  SELECT DISTINCT item_name, "group", category, sub_category, gross_revenue AS price, cost_center
  FROM ({STAGING_LINE_ITEMS_SQL}))
SELECT row_number() OVER (ORDER BY item_name NULLS LAST, "group" NULLS LAST, category NULLS LAST,
                          sub_category NULLS LAST, price NULLS LAST, cost_center NULLS LAST) - 1
         AS idx, *
FROM d
"""

STAGING_CATEGORIES_SQL = f"""
WITH d AS (SELECT DISTINCT category, sub_category, cost_center FROM ({STAGING_LINE_ITEMS_SQL}))
SELECT row_number() OVER (ORDER BY category NULLS LAST, sub_category NULLS LAST,
                          cost_center NULLS LAST) - 1 AS idx, *
FROM d
"""

LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_categories' AS table_name, count(*) AS row_count FROM ({DIM_CATEGORIES_SQL})
UNION ALL SELECT 'dim_items', count(*) FROM ({DIM_ITEMS_SQL})
UNION ALL SELECT 'fact_transactions', count(*) FROM ({FACT_TRANSACTIONS_SQL})
UNION ALL SELECT 'fact_line_items', count(*) FROM ({FACT_LINE_ITEMS_SQL})
"""

# Rows written per BI report: the row counts of the two report statements.
def _export_counts() -> str:
    from tillroll.plans.market_basket_sql import ITEM_REVENUE_IN_MULTI_SQL, SAME_SITE_PAIRS_SQL
    return f"""
SELECT 'same_site_pairs' AS report, count(*) AS rows FROM ({SAME_SITE_PAIRS_SQL})
UNION ALL
SELECT 'item_revenue_in_multi', count(*) FROM ({ITEM_REVENUE_IN_MULTI_SQL})
"""


EXPORT_BI_REPORTS_SQL = _export_counts()
