"""DataFrame-to-DataFrame operators: cleaning, keys, star schema, baskets,
lift, grading, reports and audits."""
