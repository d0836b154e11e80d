"""DuckDB reference queries that the tests use to validate the closed-form models."""

from tallyrun.runs.sql import RUNS_CTE

SCALING_CURVES = f"""
WITH {RUNS_CTE}
SELECT cluster, variant, count(*) AS n_runs, count(DISTINCT size)::INTEGER AS n_sizes,
    regr_intercept(total_s, millions) AS fixed_s, regr_slope(total_s, millions) AS s_per_million
FROM (SELECT *, CASE size WHEN '100k' THEN 0.1 WHEN '1M' THEN 1 ELSE 3 END AS millions FROM runs)
WHERE total_s > 0
GROUP BY cluster, variant
HAVING n_sizes >= 2
"""
