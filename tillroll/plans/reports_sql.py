"""SQL statements of the report and audit jobs, written for DuckDB over the input tables."""

from tillroll.plans.etl_sql import (CLEAN_POS_LINES_SQL, DIM_ITEMS_SQL, FACT_LINE_ITEMS_SQL,
                                    FACT_TRANSACTIONS_SQL)
from tillroll.plans.grading_sql import RULE_GRADE_ITEMS_SQL

SALES_BY_HOUR_SQL = f"""
SELECT transaction_cost_center AS cost_center, hour("timestamp")::INTEGER AS hour,
  count(*) AS transactions, sum(total_amount) AS revenue, sum(num_items) AS items,
  sum(total_amount) / count(*) AS avg_check
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

SALES_BY_DAY_PART_SQL = f"""
SELECT transaction_cost_center AS cost_center, day_part,
  count(*) AS transactions, sum(total_amount) AS revenue, sum(num_items) AS items,
  sum(total_amount) / count(*) AS avg_check
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

SALES_BY_MONTH_SQL = f"""
SELECT transaction_cost_center AS cost_center, strftime("timestamp", '%Y-%m') AS month,
  count(*) AS transactions, sum(total_amount) AS revenue, sum(num_items) AS items,
  sum(total_amount) / count(*) AS avg_check
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

SALES_BY_WEEKDAY_SQL = f"""
SELECT transaction_cost_center AS cost_center, isodow("timestamp")::INTEGER AS weekday,
  count(*) AS transactions, sum(total_amount) AS revenue, sum(total_amount) / count(*) AS avg_check
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

SITE_KPIS_SQL = f"""
SELECT transaction_cost_center AS cost_center, sum(total_amount) AS revenue,
  count(*) AS transactions, sum(total_amount) / count(*) AS check_average,
  sum(num_items) / count(*) AS items_per_transaction,
  min("timestamp")::DATE AS first_day, max("timestamp")::DATE AS last_day
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

SITE_MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT cost_center, month, revenue FROM ({SALES_BY_MONTH_SQL}) WHERE month IS NOT NULL)
SELECT c.cost_center, c.month, c.revenue, p.revenue AS prev_revenue,
  CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / p.revenue END AS growth
FROM m c LEFT JOIN m p
  ON p.cost_center = c.cost_center
 AND p.month = strftime(strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

PRODUCT_MIX_BY_SITE_SQL = f"""
WITH c AS (
  SELECT cost_center, category_main, count(*) AS lines,
    coalesce(sum(gross_revenue), 0)::DOUBLE AS revenue
  FROM ({CLEAN_POS_LINES_SQL}) GROUP BY ALL)
SELECT cost_center, category_main, lines, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY cost_center) <> 0
       THEN revenue / sum(revenue) OVER (PARTITION BY cost_center) END AS revenue_share
FROM c
"""

MENU_RANKING_SQL = f"""
WITH l AS (
  SELECT item_id, sum(quantity) AS units, sum(gross_revenue) AS revenue,
    sum(est_profit::DECIMAL(38, 9)) AS profit
  FROM ({FACT_LINE_ITEMS_SQL}) GROUP BY item_id),
x AS (
  SELECT i.item_id, i.item_name, i.item_cost_center, coalesce(l.units, 0)::BIGINT AS units,
    coalesce(l.revenue, 0)::DOUBLE AS revenue, coalesce(l.profit, 0)::DECIMAL(38, 9) AS profit
  FROM ({DIM_ITEMS_SQL}) i LEFT JOIN l USING (item_id))
SELECT item_id, item_name, item_cost_center, units, revenue, profit::DOUBLE AS profit,
  rank() OVER (PARTITION BY item_cost_center ORDER BY units DESC)::INTEGER AS rank_units,
  rank() OVER (PARTITION BY item_cost_center ORDER BY profit DESC)::INTEGER AS rank_profit
FROM x
"""

REFUND_SUMMARY_SQL = f"""
SELECT cost_center, item_name, count(*) AS refund_lines, sum(gross_revenue) AS refund_amount
FROM ({CLEAN_POS_LINES_SQL}) WHERE gross_revenue < 0 GROUP BY ALL
"""

BEVERAGE_ATTACH_RATE_SQL = f"""
SELECT transaction_cost_center AS cost_center, day_part, count(*) AS transactions,
  count(*) FILTER (WHERE has_beverage) AS with_beverage,
  count(*) FILTER (WHERE has_beverage) / count(*) AS attach_rate
FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT transaction_cost_center AS cost_center, num_items, count(*) AS transactions
  FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY ALL)
SELECT cost_center, num_items, transactions,
  transactions / sum(transactions) OVER (PARTITION BY cost_center) AS share
FROM c
"""

ITEM_PRICE_HISTORY_SQL = f"""
WITH s AS (
  SELECT item_name, "group", cost_center, strftime(ts, '%Y-%m') AS month, gross_revenue
  FROM ({CLEAN_POS_LINES_SQL})
  WHERE gross_revenue > 0 AND ts IS NOT NULL AND item_name IS NOT NULL),
v AS (SELECT item_name, "group", cost_center, month, gross_revenue AS v, count(*) AS n
      FROM s GROUP BY ALL)
SELECT item_name, "group", cost_center, month, v AS modal_price, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY item_name, "group", cost_center, month
                               ORDER BY n DESC, v) AS r,
         sum(n) OVER (PARTITION BY item_name, "group", cost_center, month) AS lines
  FROM v) WHERE r = 1
"""

ITEMS_WITHOUT_CATEGORY_SQL = f"""
WITH l AS (SELECT item_id, count(*) AS n_lines, sum(gross_revenue) AS revenue
           FROM ({FACT_LINE_ITEMS_SQL}) GROUP BY item_id)
SELECT i.item_id, i.item_name, i.category, i.sub_category, i.item_cost_center,
  coalesce(l.n_lines, 0) AS n_lines, coalesce(l.revenue, 0)::DOUBLE AS revenue
FROM ({DIM_ITEMS_SQL}) i LEFT JOIN l USING (item_id) WHERE i.category_id = 0
"""

UNMATCHED_LINES_REPORT_SQL = f"""
WITH c AS ({CLEAN_POS_LINES_SQL}), i AS ({DIM_ITEMS_SQL}),
u AS (
  SELECT c.* FROM c WHERE NOT EXISTS (
    SELECT 1 FROM i WHERE i.item_name = c.item_name AND i."group" = c."group"
      AND i.category = c.category_main AND i.sub_category = c.sub_category
      AND i.item_cost_center = c.cost_center))
SELECT item_name, "group", category_main, sub_category, cost_center,
  CASE WHEN item_name IS NULL OR "group" IS NULL OR category_main IS NULL OR sub_category IS NULL
         OR cost_center IS NULL THEN 'null_attribute' ELSE 'no_positive_sale' END AS reason,
  count(*) AS n_lines, coalesce(sum(gross_revenue), 0)::DOUBLE AS revenue
FROM u GROUP BY ALL
"""

CHECK_ID_REUSE_AUDIT_SQL = f"""
SELECT check_id, count(DISTINCT date) AS n_dates, count(DISTINCT cost_center) AS n_sites,
  count(*) AS n_lines
FROM ({CLEAN_POS_LINES_SQL}) GROUP BY check_id
HAVING count(DISTINCT date) > 1 OR count(DISTINCT cost_center) > 1
"""

ITEM_NAME_VARIANTS_SQL = r"""
WITH n AS (
  SELECT lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS name_key, item_name
  FROM pos_lines WHERE item_name IS NOT NULL)
SELECT name_key, list_sort(list(DISTINCT item_name)) AS variants, count(*) AS n_rows
FROM n GROUP BY name_key HAVING count(DISTINCT item_name) >= 2
"""

VALIDATE_CATEGORY_SHEET_SQL = r"""
WITH d AS (
  SELECT category_id, 'duplicate_key' AS problem FROM pos_categories c
  WHERE (SELECT count(*) FROM pos_categories o
         WHERE o.cat_level1 IS NOT DISTINCT FROM c.cat_level1
           AND o.cat_level2 IS NOT DISTINCT FROM c.cat_level2
           AND o.cat_cost_center IS NOT DISTINCT FROM c.cat_cost_center) > 1)
SELECT * FROM d
UNION ALL
SELECT category_id, 'no_margin' FROM pos_categories
WHERE margin_group IS NULL OR margin_group NOT IN ('Beverage', 'Food', 'Snacks')
UNION ALL
SELECT category_id, 'padded_text' FROM pos_categories
WHERE cat_level1 <> regexp_replace(cat_level1, '^\s+|\s+$', '', 'g')
   OR cat_level2 <> regexp_replace(cat_level2, '^\s+|\s+$', '', 'g')
   OR cat_cost_center <> regexp_replace(cat_cost_center, '^\s+|\s+$', '', 'g')
"""

HEALTHY_SHARE_BY_SITE_SQL = f"""
WITH l AS (
  SELECT i.item_cost_center AS cost_center, strftime(t."timestamp", '%Y-%m') AS month,
    l.gross_revenue, g.nutri_score IN ('A', 'B') AS healthy
  FROM ({FACT_LINE_ITEMS_SQL}) l
  JOIN ({DIM_ITEMS_SQL}) i ON i.item_id = l.item_id
  JOIN ({RULE_GRADE_ITEMS_SQL}) g ON g.item_id = l.item_id
  JOIN ({FACT_TRANSACTIONS_SQL}) t ON t.transaction_id = l.transaction_id
  WHERE l.item_id <> 0)
SELECT cost_center, month, count(*) AS lines, sum(gross_revenue) AS revenue,
  count(*) FILTER (WHERE healthy) AS healthy_lines,
  coalesce(sum(gross_revenue) FILTER (WHERE healthy), 0)::DOUBLE AS healthy_revenue,
  CASE WHEN sum(gross_revenue) <> 0
       THEN coalesce(sum(gross_revenue) FILTER (WHERE healthy), 0) / sum(gross_revenue) END
    AS healthy_revenue_share
FROM l GROUP BY ALL
"""

ITEM_MIX_BY_DAY_PART_SQL = f"""
WITH l AS (
  SELECT i.item_cost_center AS cost_center, t.day_part, i.item_name, l.gross_revenue
  FROM ({FACT_LINE_ITEMS_SQL}) l
  JOIN ({DIM_ITEMS_SQL}) i ON i.item_id = l.item_id
  JOIN ({FACT_TRANSACTIONS_SQL}) t ON t.transaction_id = l.transaction_id
  WHERE l.item_id <> 0),
p AS (SELECT cost_center, day_part, item_name, count(*) AS lines, sum(gross_revenue) AS revenue
      FROM l GROUP BY ALL)
SELECT cost_center, day_part, item_name, lines, revenue,
  lines / sum(lines) OVER (PARTITION BY cost_center, day_part) AS line_share
FROM p
"""
