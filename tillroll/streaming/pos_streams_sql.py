"""SQL statements of the streaming jobs' final results, written for DuckDB over
the input tables (a stream that has consumed the whole table must equal them)."""

from tillroll.plans.etl_sql import CLEAN_POS_LINES_SQL
from tillroll.plans.market_basket_sql import PAIR_COUNTS_SQL

STREAM_CLEAN_LINES_SQL = CLEAN_POS_LINES_SQL

STREAM_PAIR_COUNTS_SQL = PAIR_COUNTS_SQL

STREAM_SITE_HOURLY_REVENUE_SQL = r"""
WITH l AS (
  SELECT cost_center,
    CASE WHEN regexp_full_match(date || ' ' || sale_time_exact,
                                '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d(:[0-5]\d)?')
         THEN try_strptime(date || ' ' || sale_time_exact, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    END AS ts,
    CASE WHEN isnan(gross_revenue) THEN NULL ELSE gross_revenue END AS rev
  FROM pos_lines)
SELECT cost_center, date_trunc('hour', ts) AS hour_start, count(*) AS lines,
  coalesce(sum(rev), 0)::DOUBLE AS revenue
FROM l WHERE ts IS NOT NULL AND cost_center IS NOT NULL GROUP BY ALL
"""
