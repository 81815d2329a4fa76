"""SQL statements of the cleaning and star-schema jobs, written for DuckDB over
the input tables registered as views under their own names.

They state each job's result independently of the Spark code (whole-table
window numbering, explicit vote counting) and the tests compare the two.
"""

# Cleaned lines: key fields present, group split off, category folded to ASCII,
# one row per sale key with max revenue, voted category and meal period, and
# the group of the earliest source row.
CLEAN_POS_LINES_SQL = r"""
WITH raw AS (
  SELECT src_row, check_id,
    CASE WHEN strpos(item_name, ' - ') > 0
         THEN substr(item_name, strpos(item_name, ' - ') + 3) ELSE item_name END AS item_name,
    CASE WHEN strpos(item_name, ' - ') > 0
         THEN substr(item_name, 1, strpos(item_name, ' - ') - 1) ELSE item_name END AS "group",
    date, sale_time_exact, is_beverage_on_check AS beverage_flag_raw, cost_center,
    regexp_replace(strip_accents(coalesce(category, 'nan')), '[^\x00-\x7F]', '', 'g') AS category_key,
    category, day_part,
    CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS gross_revenue
  FROM pos_lines
  WHERE check_id IS NOT NULL AND item_name IS NOT NULL AND date IS NOT NULL
    AND sale_time_exact IS NOT NULL AND is_beverage_on_check IS NOT NULL AND cost_center IS NOT NULL
),
base AS (
  SELECT check_id, item_name, date, sale_time_exact, beverage_flag_raw, cost_center, category_key,
         max(gross_revenue) AS gross_revenue, arg_min("group", src_row) AS "group"
  FROM raw GROUP BY ALL
),
cat_votes AS (
  SELECT check_id, item_name, date, sale_time_exact, beverage_flag_raw, cost_center, category_key,
         category AS v, count(*) AS n
  FROM raw WHERE category IS NOT NULL GROUP BY ALL
),
cat_mode AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY check_id, item_name, date, sale_time_exact,
                                 beverage_flag_raw, cost_center, category_key
                                 ORDER BY n DESC, v) AS r
    FROM cat_votes) WHERE r = 1
),
part_votes AS (
  SELECT check_id, item_name, date, sale_time_exact, beverage_flag_raw, cost_center, category_key,
         day_part AS v, count(*) AS n
  FROM raw WHERE day_part IS NOT NULL GROUP BY ALL
),
part_mode AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY check_id, item_name, date, sale_time_exact,
                                 beverage_flag_raw, cost_center, category_key
                                 ORDER BY n DESC, v) AS r
    FROM part_votes) WHERE r = 1
),
deduped AS (
  SELECT b.*, c.v AS category, p.v AS day_part
  FROM base b
  LEFT JOIN cat_mode c USING (check_id, item_name, date, sale_time_exact, beverage_flag_raw,
                              cost_center, category_key)
  LEFT JOIN part_mode p USING (check_id, item_name, date, sale_time_exact, beverage_flag_raw,
                               cost_center, category_key)
)
SELECT check_id, item_name, "group", date, sale_time_exact, beverage_flag_raw, cost_center,
  category_key, category,
  regexp_replace(CASE WHEN strpos(category, '>') > 0
                      THEN substr(category, 1, strpos(category, '>') - 1) ELSE category END,
                 '^\s+|\s+$', '', 'g') AS category_main,
  regexp_replace(CASE WHEN strpos(category, '>') > 0
                      THEN substr(category, strpos(category, '>') + 1) ELSE category END,
                 '^\s+|\s+$', '', 'g') AS sub_category,
  day_part, gross_revenue,
  CASE WHEN regexp_full_match(date || ' ' || sale_time_exact,
                              '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d(:[0-5]\d)?')
       THEN try_strptime(date || ' ' || sale_time_exact, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
  END AS ts,
  coalesce(lower(regexp_replace(beverage_flag_raw, '^\s+|\s+$', '', 'g')) = 'yes', false)
    AS has_beverage
FROM deduped
"""

DEDUPE_AUDIT_SQL = f"""
WITH before AS (
  SELECT count(*) AS rows_before,
         coalesce(sum(CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END), 0)
           AS revenue_before
  FROM pos_lines),
after AS (
  SELECT count(*) AS rows_after, coalesce(sum(gross_revenue), 0) AS revenue_after
  FROM ({CLEAN_POS_LINES_SQL}))
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
  CASE WHEN rows_before > 0 THEN 100.0 * (rows_before - rows_after) / rows_before END::DOUBLE
    AS rows_removed_pct,
  revenue_before, revenue_after, revenue_before - revenue_after AS revenue_removed,
  CASE WHEN revenue_before <> 0 THEN 100.0 * (revenue_before - revenue_after) / revenue_before END
    AS revenue_removed_pct
FROM before, after
"""

DIM_CATEGORIES_SQL = """
SELECT category_id, cat_level1, cat_level2, cat_cost_center, margin_group,
  CASE margin_group WHEN 'Beverage' THEN 0.6 WHEN 'Food' THEN 0.4 WHEN 'Snacks' THEN 0.3
  END::DOUBLE AS margin
FROM pos_categories
"""

DIM_ITEMS_SQL = f"""
WITH clean AS ({CLEAN_POS_LINES_SQL}),
votes AS (
  SELECT item_name, "group", category_main, sub_category, cost_center, gross_revenue AS v,
         count(*) AS n
  FROM clean
  WHERE gross_revenue > 0 AND item_name IS NOT NULL AND "group" IS NOT NULL
    AND category_main IS NOT NULL AND sub_category IS NOT NULL AND cost_center IS NOT NULL
  GROUP BY ALL),
priced AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_name, "group", category_main, sub_category,
                                 cost_center ORDER BY n DESC, v) AS r
    FROM votes) WHERE r = 1),
items AS (
  SELECT row_number() OVER (ORDER BY item_name, "group", category_main, sub_category, cost_center)
           AS item_id, item_name, "group", category_main, sub_category, cost_center, v AS price
  FROM priced),
cats AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cat_level1, cat_level2, cat_cost_center
                                 ORDER BY category_id) AS r
    FROM ({DIM_CATEGORIES_SQL})) WHERE r = 1)
SELECT i.item_id, i.item_name, i."group", i.category_main AS category, i.sub_category, i.price,
  i.cost_center AS item_cost_center, c.cat_level1, c.cat_level2, c.cat_cost_center,
  (CASE WHEN c.category_id IS NOT NULL THEN coalesce(c.margin, 0) ELSE 0 END)::DOUBLE AS margin,
  coalesce(c.category_id, 0) AS category_id,
  (CASE WHEN c.category_id IS NOT NULL AND c.margin IS NOT NULL THEN i.price * (1 - c.margin)
        ELSE 0 END)::DOUBLE AS est_cost
FROM items i
LEFT JOIN cats c
  ON i.category_main = c.cat_level1 AND i.sub_category = c.cat_level2
 AND i.cost_center = c.cat_cost_center
"""

FACT_TRANSACTIONS_SQL = f"""
WITH clean AS ({CLEAN_POS_LINES_SQL}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY item_name, date, sale_time_exact,
                               beverage_flag_raw, cost_center, category_key) AS o
  FROM clean),
group_votes AS (
  SELECT check_id, "group" AS v, count(*) AS n FROM clean WHERE "group" IS NOT NULL GROUP BY ALL),
group_mode AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY n DESC, v) AS r
    FROM group_votes) WHERE r = 1),
tx AS (
  SELECT check_id,
    arg_min(ts, o) FILTER (WHERE ts IS NOT NULL) AS "timestamp",
    coalesce(sum(gross_revenue), 0)::DOUBLE AS total_amount,
    count(*) AS num_items,
    arg_min(cost_center, o) FILTER (WHERE cost_center IS NOT NULL) AS transaction_cost_center,
    arg_min(has_beverage, o) FILTER (WHERE has_beverage IS NOT NULL) AS has_beverage,
    arg_min(day_part, o) FILTER (WHERE day_part IS NOT NULL) AS day_part
  FROM ordered GROUP BY check_id)
SELECT row_number() OVER (ORDER BY tx.check_id) AS transaction_id, tx.check_id, "timestamp",
  total_amount, num_items, transaction_cost_center, g.v AS top_group, has_beverage, day_part
FROM tx LEFT JOIN group_mode g USING (check_id)
"""

# Receipts split by the day and site of their lines.
FACT_VISITS_SQL = rf"""
WITH clean AS (
  SELECT *, regexp_replace(cost_center, '^\s+|\s+$', '', 'g') AS site,
    CASE WHEN regexp_full_match(date, '\d{{4}}-\d{{2}}-\d{{2}}( 00:00:00)?') THEN try_cast(substr(date, 1, 10) AS DATE)
         WHEN regexp_full_match(date, '\d{{1,2}}/\d{{1,2}}/\d{{4}}')
         THEN try_cast(split_part(date, '/', 3) || '-' || lpad(split_part(date, '/', 1), 2, '0') || '-' || lpad(split_part(date, '/', 2), 2, '0') AS DATE)
    END AS sale_day
  FROM ({CLEAN_POS_LINES_SQL})),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY check_id, sale_day, site ORDER BY item_name, date, sale_time_exact,
                               beverage_flag_raw, cost_center, category_key) AS o
  FROM clean),
votes AS (SELECT check_id, sale_day, site, "group" AS v, count(*) AS n FROM clean GROUP BY ALL),
top AS (SELECT check_id, sale_day, site, first(v ORDER BY n DESC, v) AS top_group FROM votes WHERE v IS NOT NULL GROUP BY ALL),
visits AS (
  SELECT check_id, sale_day, site, arg_min(ts, o) FILTER (WHERE ts IS NOT NULL) AS "timestamp",
    coalesce(sum(gross_revenue), 0)::DOUBLE AS total_amount, count(*) AS num_items,
    arg_min(has_beverage, o) FILTER (WHERE has_beverage IS NOT NULL) AS has_beverage,
    arg_min(day_part, o) FILTER (WHERE day_part IS NOT NULL) AS day_part
  FROM ordered GROUP BY ALL)
SELECT v.check_id, v.sale_day, v.site, "timestamp", total_amount, num_items, top_group, has_beverage, day_part
FROM visits v LEFT JOIN top t
  ON t.check_id = v.check_id AND t.site = v.site AND t.sale_day IS NOT DISTINCT FROM v.sale_day
"""

FACT_LINE_ITEMS_SQL = f"""
WITH clean AS ({CLEAN_POS_LINES_SQL}),
items AS ({DIM_ITEMS_SQL}),
tx AS ({FACT_TRANSACTIONS_SQL}),
joined AS (
  SELECT l.*, t.transaction_id, i.item_id, i.margin AS item_margin, i.price AS item_price
  FROM clean l
  LEFT JOIN tx t ON l.check_id = t.check_id
  LEFT JOIN items i
    ON l.item_name = i.item_name AND l."group" = i."group" AND l.category_main = i.category
   AND l.sub_category = i.sub_category AND l.cost_center = i.item_cost_center)
SELECT
  row_number() OVER (ORDER BY check_id, item_name, date, sale_time_exact, beverage_flag_raw,
                     cost_center, category_key) AS line_item_id,
  transaction_id, coalesce(item_id, 0) AS item_id,
  coalesce(gross_revenue, 0)::DOUBLE AS gross_revenue,
  coalesce(item_margin, 0)::DOUBLE AS margin,
  item_price AS price,
  (CASE WHEN item_id IS NOT NULL THEN coalesce(gross_revenue, 0) * (1 - item_margin) ELSE 0 END)::DOUBLE
    AS est_cost,
  (CASE WHEN item_id IS NOT NULL
        THEN coalesce(gross_revenue, 0) - coalesce(gross_revenue, 0) * (1 - item_margin) ELSE 0 END)::DOUBLE
    AS est_profit,
  (CASE WHEN item_price IS NULL OR gross_revenue IS NULL THEN 0
        ELSE round_even(gross_revenue / item_price, 0) END)::INTEGER AS quantity
FROM joined
"""

QUANTITY_AUDIT_SQL = f"""
WITH pos AS (SELECT * FROM ({FACT_LINE_ITEMS_SQL}) WHERE gross_revenue > 0),
c AS (
  SELECT count(*) AS positive_lines,
    count(*) FILTER (WHERE quantity = round(quantity)) AS whole_after_rounding,
    count(*) FILTER (WHERE price IS NOT NULL
                      AND abs(gross_revenue / price - round(gross_revenue / price)) <= 1e-9)
      AS whole_before_rounding
  FROM pos)
SELECT positive_lines, whole_after_rounding,
  (CASE WHEN positive_lines > 0 THEN 100.0 * whole_after_rounding / positive_lines ELSE 0 END)::DOUBLE
    AS whole_after_pct,
  whole_before_rounding,
  (CASE WHEN positive_lines > 0 THEN 100.0 * whole_before_rounding / positive_lines ELSE 0 END)::DOUBLE
    AS whole_before_pct
FROM c
"""
