"""SQL statements of the market-basket and lift jobs, written for DuckDB over
the input tables. They follow the textbook definitions (named lines from the
line fact joined to the item dimension, pairs by self-join) rather than the
Spark plan, so the tests compare two independent derivations."""

from tillroll.plans.etl_sql import DIM_ITEMS_SQL, FACT_LINE_ITEMS_SQL

NAMED_LINES_SQL = f"""
SELECT l.transaction_id, i.item_name, l.gross_revenue
FROM ({FACT_LINE_ITEMS_SQL}) l JOIN ({DIM_ITEMS_SQL}) i ON l.item_id = i.item_id
"""

BASKET_LISTS_SQL = f"""
SELECT transaction_id, list_sort(list_distinct(list(item_name))) AS names,
  count(*) AS n_lines, count(DISTINCT item_name) AS n_names
FROM ({NAMED_LINES_SQL}) GROUP BY transaction_id
"""

PAIR_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT transaction_id, item_name FROM ({NAMED_LINES_SQL}))
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS frequency,
  min(a.transaction_id) AS first_transaction_id
FROM e a JOIN e b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
GROUP BY ALL
"""


def _top_pairs(k: int) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, first_transaction_id, item_a, item_b)::INTEGER
           AS rank, item_a, item_b, frequency
  FROM ({PAIR_COUNTS_SQL})) WHERE rank <= {k}
"""


TOP_PAIRS_SQL = _top_pairs(10)
TOP_50_PAIRS_SQL = _top_pairs(50)

TOP_ITEMS_IN_MULTI_SQL = f"""
WITH b AS ({BASKET_LISTS_SQL}),
c AS (SELECT unnest(names) AS item FROM b WHERE n_lines > 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, item)::INTEGER AS rank, item,
         count(*) AS frequency
  FROM c GROUP BY item) WHERE rank <= 10
"""

SINGLE_BASKETS_SQL = f"""
SELECT transaction_id, names[1] AS item_name FROM ({BASKET_LISTS_SQL}) WHERE n_lines = 1
"""

PAIR_MEMBERS_SQL = f"""
SELECT item_a AS item FROM ({TOP_PAIRS_SQL}) UNION SELECT item_b FROM ({TOP_PAIRS_SQL})
"""

SOLO_COUNTS_SQL = f"""
SELECT item_name AS item, count(*) AS single_frequency
FROM ({SINGLE_BASKETS_SQL}) WHERE item_name IN (SELECT item FROM ({PAIR_MEMBERS_SQL}))
GROUP BY item_name
"""

BASKET_ITEM_REVENUE_SQL = f"""
WITH n AS ({NAMED_LINES_SQL}),
multi AS (SELECT transaction_id FROM n GROUP BY transaction_id HAVING count(*) > 1)
SELECT transaction_id, item_name, sum(gross_revenue::DECIMAL(28, 9))::DOUBLE AS revenue, count(*) AS n_lines
FROM n WHERE transaction_id IN (SELECT transaction_id FROM multi)
GROUP BY ALL
"""

BASKET_PAIR_REVENUE_SQL = f"""
WITH r AS ({BASKET_ITEM_REVENUE_SQL})
SELECT a.transaction_id, a.item_name AS item_a, b.item_name AS item_b,
  a.revenue + b.revenue AS pair_revenue
FROM r a JOIN r b ON a.transaction_id = b.transaction_id AND a.item_name < b.item_name
"""

PAIR_TOTALS_SQL = f"""
SELECT item_a, item_b, count(*) AS frequency, sum(pair_revenue::DECIMAL(28, 9))::DOUBLE AS total_revenue
FROM ({BASKET_PAIR_REVENUE_SQL}) GROUP BY ALL
"""

PAIR_REVENUE_SQL = f"""
SELECT * FROM ({PAIR_TOTALS_SQL}) WHERE total_revenue > 0
ORDER BY frequency DESC, item_a, item_b
"""

ITEM_SITE_SQL = f"""
SELECT item_name, arg_max(item_cost_center, item_id) AS cost_center
FROM ({DIM_ITEMS_SQL}) GROUP BY item_name
"""

SAME_SITE_PAIRS_SQL = f"""
WITH s AS ({ITEM_SITE_SQL})
SELECT sa.cost_center, p.item_a, p.item_b, p.frequency, p.total_revenue
FROM ({PAIR_TOTALS_SQL}) p
JOIN s sa ON sa.item_name = p.item_a
JOIN s sb ON sb.item_name = p.item_b
WHERE sa.cost_center = sb.cost_center AND p.total_revenue > 0
ORDER BY p.total_revenue DESC, p.item_a, p.item_b
"""

ITEM_REVENUE_IN_MULTI_SQL = f"""
WITH r AS (
  SELECT item_name AS item, count(*) AS frequency, sum(revenue::DECIMAL(28, 9))::DOUBLE AS total_revenue
  FROM ({BASKET_ITEM_REVENUE_SQL}) GROUP BY item_name)
SELECT r.item, s.cost_center, r.frequency, r.total_revenue
FROM r LEFT JOIN ({ITEM_SITE_SQL}) s ON s.item_name = r.item
WHERE r.total_revenue > 0
ORDER BY r.total_revenue DESC, r.item
"""

UNIT_PROFIT_SQL = f"""
SELECT item_name,
  CASE WHEN avg(price) = 0 THEN 0 ELSE avg(price) * avg(margin) END::DOUBLE AS unit_profit
FROM ({DIM_ITEMS_SQL}) GROUP BY item_name
"""

COMBO_LIFT_SQL = f"""
WITH t AS ({TOP_PAIRS_SQL}), s AS ({SOLO_COUNTS_SQL}), u AS ({UNIT_PROFIT_SQL}),
x AS (
  SELECT t.rank, t.item_a, t.item_b,
    coalesce(sa.single_frequency, 0) AS solo_a, coalesce(sb.single_frequency, 0) AS solo_b,
    coalesce(ua.unit_profit, 0) * 1.0 AS profit_a, coalesce(ub.unit_profit, 0) * 1.0 AS profit_b
  FROM t
  LEFT JOIN s sa ON sa.item = t.item_a LEFT JOIN s sb ON sb.item = t.item_b
  LEFT JOIN u ua ON ua.item_name = t.item_a LEFT JOIN u ub ON ub.item_name = t.item_b)
SELECT rank, item_a, item_b, solo_a, solo_b, profit_a, profit_b,
  solo_a * profit_b * 0.5 AS lift_a, solo_b * profit_a * 0.5 AS lift_b,
  solo_a * profit_b * 0.5 + solo_b * profit_a * 0.5 AS total_lift
FROM x ORDER BY rank
"""

OVERALL_LIFT_SQL = f"""
SELECT coalesce(sum(total_lift), 0)::DOUBLE AS overall_lift FROM ({COMBO_LIFT_SQL})
"""


def _scenarios(solo_sql: str) -> str:
    return f"""
WITH t AS ({TOP_50_PAIRS_SQL}), s AS ({solo_sql}), u AS ({UNIT_PROFIT_SQL}),
sc AS (SELECT * FROM (VALUES ('Low', 0.3::DOUBLE), ('Base', 0.5::DOUBLE), ('High', 0.8::DOUBLE))
       v(scenario, rate)),
x AS (
  SELECT t.rank, t.item_a, t.item_b,
    coalesce(sa.single_frequency, 0) AS solo_a, coalesce(sb.single_frequency, 0) AS solo_b,
    coalesce(ua.unit_profit, 0) * 0.85 AS profit_a, coalesce(ub.unit_profit, 0) * 0.85 AS profit_b
  FROM t
  LEFT JOIN s sa ON sa.item = t.item_a LEFT JOIN s sb ON sb.item = t.item_b
  LEFT JOIN u ua ON ua.item_name = t.item_a LEFT JOIN u ub ON ub.item_name = t.item_b)
SELECT sc.scenario, sc.rate, x.rank, x.item_a, x.item_b, x.solo_a, x.solo_b,
  (x.solo_a * x.profit_b + x.solo_b * x.profit_a) * sc.rate * 1.2 AS total_lift
FROM x, sc
"""


LIFT_SCENARIOS_SQL = _scenarios(SOLO_COUNTS_SQL)

LIFT_SCENARIOS_FULL_SCOPE_SQL = _scenarios(f"""
SELECT item_name AS item, count(*) AS single_frequency FROM ({SINGLE_BASKETS_SQL})
GROUP BY item_name
""")

SCENARIO_TOTALS_SQL = f"""
WITH sc AS (SELECT * FROM (VALUES ('Low'), ('Base'), ('High')) v(scenario)),
l AS ({LIFT_SCENARIOS_SQL})
SELECT sc.scenario, coalesce(sum(l.total_lift), 0)::DOUBLE AS total_lift
FROM sc LEFT JOIN l ON l.scenario = sc.scenario GROUP BY sc.scenario
"""

COMBO_BREAK_EVEN_SQL = f"""
WITH l AS ({LIFT_SCENARIOS_FULL_SCOPE_SQL}),
p AS (SELECT item_name, avg(price) AS price FROM ({DIM_ITEMS_SQL}) GROUP BY item_name),
x AS (
  SELECT t.rank, t.item_a, t.item_b, t.frequency, l.solo_a, l.solo_b,
    t.frequency * (pa.price + pb.price) * (1 - 0.85::DOUBLE) AS given_away, l.total_lift / l.rate AS full_gain
  FROM ({TOP_50_PAIRS_SQL}) t JOIN l ON l.rank = t.rank AND l.scenario = 'Base'
  JOIN p pa ON pa.item_name = t.item_a JOIN p pb ON pb.item_name = t.item_b)
SELECT *, CASE WHEN full_gain <> 0 THEN given_away / full_gain END AS break_even_uptake FROM x
"""
