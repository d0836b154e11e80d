"""DuckDB reference queries that tests compare to the live tables once all input is processed."""

from tallyrun.runs.sql import CELLS_CTE, LABEL_PARTS, SPEEDUP_CTE
from tallyrun.sales.sql import COLUMNS, TOP_THREE_PER_CATEGORY, build_transaction_ctes
from tallyrun.uploads.sql import PARSED_LINES_CTE

_READINGS_CTE = "readings AS (SELECT DISTINCT * FROM step_samples)"

TOP_TRANSACTIONS = f"SELECT * EXCLUDE (price_bucket) FROM ({TOP_THREE_PER_CATEGORY})"

ENRICHED_LINES = f"""
WITH {PARSED_LINES_CTE}, {build_transaction_ctes("valid_lines")}
SELECT upload_id, line_no, {COLUMNS}, revenue::DOUBLE AS revenue, price_bucket, vertical, tier
FROM kept LEFT JOIN category_meta USING (category)
"""

UPLOAD_PROGRESS = """
SELECT upload_id,
    uploads.upload_id IS NOT NULL AS announced,
    declared_rows,
    count(*) FILTER (line_no > 1 AND line_text <> '') AS loaded_rows,
    max(line_no) AS last_line_no,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS loaded_bytes,
    coalesce(declared_rows = loaded_rows, false) AS is_whole
FROM uploads FULL JOIN upload_lines USING (upload_id)
GROUP BY 1, 2, 3
"""

SPEEDUP_BOARD = f"""
WITH {CELLS_CTE}, {SPEEDUP_CTE}
SELECT cluster, size, variant, entry_id, total_s, baseline_s, speedup FROM compared
"""

HOURLY_STEP_TIMES = f"""
WITH {_READINGS_CTE}
SELECT date_trunc('hour', ended_at) AS window_start, step, count(*) AS n_samples,
    avg(date_diff('microsecond', started_at, ended_at)) / 1e6 AS mean_s,
    max(date_diff('microsecond', started_at, ended_at)) / 1e6 AS max_s,
    max(heap_total_bytes - heap_free_bytes) / 1048576 AS max_ram_mb
FROM readings
GROUP BY 1, 2
"""

UNFINISHED_RUNS = f"""
WITH {_READINGS_CTE}
SELECT run_id, min(experiment) AS experiment, count(*)::INTEGER AS n_steps,
    last(step ORDER BY ended_at, step) AS last_step, max(ended_at) AS last_seen_at
FROM readings
GROUP BY run_id
HAVING NOT bool_or(step = '7_write')
"""

BENCHMARK_SESSIONS = f"""
WITH {_READINGS_CTE},
paused AS (
    SELECT *, ended_at >= INTERVAL 600 SECOND
        + lag(ended_at) OVER (PARTITION BY cluster ORDER BY ended_at) AS follows_pause
    FROM (SELECT *, {LABEL_PARTS} FROM readings)
    WHERE cluster IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY cluster ORDER BY ended_at) AS session
    FROM paused
)
SELECT cluster, min(ended_at) AS first_at, max(ended_at) AS last_at, count(*) AS n_samples,
    count(DISTINCT run_id) AS n_runs, count(*) FILTER (step = '7_write') AS n_finished
FROM numbered
GROUP BY cluster, session
"""
