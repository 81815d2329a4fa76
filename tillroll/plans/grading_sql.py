"""SQL statements of the grading jobs, written for DuckDB over the input tables."""

from tillroll.plans.etl_sql import DIM_ITEMS_SQL, FACT_LINE_ITEMS_SQL

# Words are maximal runs of letters and digits of the lower-cased item text.
_RULE_GRADE = r"""
CASE
  WHEN len(list_intersect(regexp_split_to_array(lower(concat_ws(' ', coalesce(item_name, ''),
        coalesce(category, ''), coalesce(sub_category, ''))), '[^\p{L}\p{N}]+'),
        ['soda', 'cola', 'energy', 'candy', 'sugary', 'sweet', 'fried', 'fries'])) > 0 THEN 'E'
  WHEN len(list_intersect(regexp_split_to_array(lower(concat_ws(' ', coalesce(item_name, ''),
        coalesce(category, ''), coalesce(sub_category, ''))), '[^\p{L}\p{N}]+'),
        ['water', 'fruit', 'fruits', 'vegetable', 'vegetables', 'salad', 'unsweetened',
         'coffee', 'tea'])) > 0 THEN 'A'
  ELSE 'C'
END
"""

RULE_GRADE_ITEMS_SQL = f"""
SELECT item_id, {_RULE_GRADE} AS nutri_score FROM ({DIM_ITEMS_SQL})
"""

VALIDATE_GRADE_REPLIES_SQL = r"""
SELECT request_id, item_name, category, sub_category,
  CASE WHEN upper(regexp_replace(reply, '^\s+|\s+$', '', 'g')) IN ('A', 'B', 'C', 'D', 'E')
       THEN upper(regexp_replace(reply, '^\s+|\s+$', '', 'g')) ELSE 'C' END AS grade,
  NOT coalesce(upper(regexp_replace(reply, '^\s+|\s+$', '', 'g')) IN ('A', 'B', 'C', 'D', 'E'), false)
    AS is_fallback
FROM grade_replies
"""

LATEST_ITEM_GRADES_SQL = f"""
WITH v AS (
  SELECT v.*, r.requested_at
  FROM ({VALIDATE_GRADE_REPLIES_SQL}) v JOIN grade_replies r USING (request_id))
SELECT item_name, category, sub_category,
  coalesce(arg_max(grade, (requested_at, request_id)) FILTER (WHERE NOT is_fallback), 'C') AS grade,
  count(*) FILTER (WHERE NOT is_fallback) = 0 AS is_fallback,
  count(*) AS n_requests, count(*) FILTER (WHERE NOT is_fallback) AS n_valid
FROM v GROUP BY ALL
"""

GRADE_LABEL_CONFLICTS_SQL = """
SELECT item_name, category, sub_category,
  list_sort(list_distinct(list(nutri_score) FILTER (WHERE nutri_score IS NOT NULL))) AS grades,
  count(nutri_score) AS n_labels
FROM grade_labels GROUP BY ALL
HAVING count(DISTINCT nutri_score) >= 2
"""

GRADED_ITEMS_SQL = f"""
SELECT i.*, g.nutri_score FROM ({DIM_ITEMS_SQL}) i JOIN ({RULE_GRADE_ITEMS_SQL}) g USING (item_id)
"""

PRICE_MARGIN_BY_GRADE_SQL = f"""
SELECT nutri_score, count(*) AS n_items, avg(price) AS avg_price, avg(margin) AS avg_margin,
  avg(est_cost) AS avg_est_cost
FROM ({GRADED_ITEMS_SQL}) GROUP BY nutri_score
"""

GRADE_PRICE_GAP_BY_CATEGORY_SQL = f"""
SELECT category,
  count(*) FILTER (WHERE nutri_score IN ('A', 'B')) AS n_healthy,
  count(*) FILTER (WHERE nutri_score IN ('D', 'E')) AS n_unhealthy,
  avg(price) FILTER (WHERE nutri_score IN ('A', 'B')) AS healthy_avg_price,
  avg(price) FILTER (WHERE nutri_score IN ('D', 'E')) AS unhealthy_avg_price,
  avg(price) FILTER (WHERE nutri_score IN ('A', 'B'))
    - avg(price) FILTER (WHERE nutri_score IN ('D', 'E')) AS gap
FROM ({GRADED_ITEMS_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

PUBLISH_GRADED_ITEMS_SQL = GRADED_ITEMS_SQL

MODEL_GRADE_BACKLOG_SQL = f"""
WITH i AS (
  SELECT item_name, category, sub_category, coalesce(sum(l.gross_revenue), 0)::DOUBLE AS revenue
  FROM ({DIM_ITEMS_SQL}) i LEFT JOIN ({FACT_LINE_ITEMS_SQL}) l USING (item_id) GROUP BY ALL),
last AS (
  SELECT item_name, category, sub_category, error AS last_error FROM grade_replies
  QUALIFY row_number() OVER (PARTITION BY item_name, category, sub_category ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT item_name, category, sub_category, coalesce(g.n_requests, 0) AS n_requests, last_error, revenue
FROM i LEFT JOIN ({LATEST_ITEM_GRADES_SQL}) g USING (item_name, category, sub_category)
LEFT JOIN last USING (item_name, category, sub_category)
WHERE coalesce(g.is_fallback, true)
"""
