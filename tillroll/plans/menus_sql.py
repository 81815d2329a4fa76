"""SQL statements of the menu and pricing jobs, written for DuckDB over the input tables."""

from tillroll.plans.etl_sql import CLEAN_POS_LINES_SQL, FACT_LINE_ITEMS_SQL
from tillroll.plans.grading_sql import GRADED_ITEMS_SQL
from tillroll.plans.reports_sql import ITEM_PRICE_HISTORY_SQL

HARMONIZE_SITE_MENUS_SQL = rf"""
WITH sold AS (
  SELECT lower(regexp_replace("group", '^\s+|\s+$', '', 'g')) AS group_key,
    lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS item_key,
    regexp_replace(cost_center, '^\s+|\s+$', '', 'g') AS site, gross_revenue AS price
  FROM ({CLEAN_POS_LINES_SQL}) WHERE gross_revenue > 0),
votes AS (SELECT group_key, item_key, site, price, count(*) AS n FROM sold GROUP BY ALL),
per AS (
  SELECT group_key, item_key, site, sum(n)::BIGINT AS lines, sum(n * price) AS revenue,
    first(price ORDER BY n DESC, price) AS price
  FROM votes GROUP BY ALL),
grid AS (
  SELECT * FROM (SELECT DISTINCT group_key, item_key FROM sold), (SELECT DISTINCT site FROM sold))
SELECT g.group_key, g.item_key, g.site, coalesce(p.lines, 0) AS lines, coalesce(p.revenue, 0) AS revenue, p.price,
  p.price - (SELECT min(o.price) FROM per o
             WHERE o.group_key = g.group_key AND o.item_key = g.item_key AND o.site <> g.site) AS price_gap
FROM grid g LEFT JOIN per p USING (group_key, item_key, site)
"""

PRICE_CHANGE_RESPONSE_SQL = f"""
WITH h AS ({ITEM_PRICE_HISTORY_SQL}),
s AS (SELECT *, lines / sum(lines) OVER (PARTITION BY cost_center, month) AS share FROM h),
pairs AS (
  SELECT now.*, old.month AS prev_month, old.modal_price AS old_price, old.lines AS lines_before, old.share AS share_before
  FROM s now JOIN s old ON now.item_name = old.item_name AND now."group" IS NOT DISTINCT FROM old."group"
    AND now.cost_center = old.cost_center AND old.month < now.month
  QUALIFY row_number() OVER (PARTITION BY now.item_name, now."group", now.cost_center, now.month ORDER BY old.month DESC) = 1)
SELECT item_name, "group", cost_center, month, prev_month, old_price, modal_price AS new_price, lines_before,
  lines AS lines_after, share_before, share AS share_after, modal_price / old_price - 1 AS price_change,
  share / share_before - 1 AS share_change, (share / share_before - 1) / (modal_price / old_price - 1) AS elasticity
FROM pairs WHERE modal_price <> old_price
"""

HEALTHY_PRICE_PLAN_SQL = f"""
WITH i AS ({GRADED_ITEMS_SQL}),
t AS (SELECT item_cost_center, category, avg(price) AS target_price FROM i WHERE nutri_score IN ('D', 'E') GROUP BY ALL),
u AS (SELECT item_id, sum(quantity)::BIGINT AS units FROM ({FACT_LINE_ITEMS_SQL}) GROUP BY item_id)
SELECT i.item_id, item_name, category, item_cost_center, nutri_score, price, target_price, price - target_price AS price_cut,
  coalesce(units, 0) AS units, coalesce(units, 0) * (price - target_price) AS revenue_cost
FROM i JOIN t USING (item_cost_center, category) LEFT JOIN u ON u.item_id = i.item_id
WHERE nutri_score IN ('A', 'B') AND price - target_price > 0.000001
"""
