"""DuckDB reference queries that the tests use to validate job output."""

from tallyrun.runs.sql import FILE_ENTRIES_CTE, IS_PLANNED, LABEL_PARTS, SPEEDUP_CTE
from tallyrun.sales.sql import MEASURES, RANKED_CTE

REPORT_PER_VARIANT = f"""
WITH {RANKED_CTE},
report AS (
    SELECT category, region, tier, {MEASURES}, count(*) FILTER (rank_in_cat <= 3) AS top_rows
    FROM ranked LEFT JOIN category_meta USING (category)
    GROUP BY category, region, tier
)
SELECT unnest((SELECT list(variant_name) FROM run_variants)) AS variant, * FROM report
"""

COMPARED_RUNS = f"""
WITH {FILE_ENTRIES_CTE},
last_entries AS (
    SELECT *, {LABEL_PARTS}
    FROM file_entries
    QUALIFY row_number() OVER (
        PARTITION BY experiment ORDER BY collected_at DESC, file_id DESC, entry_no DESC) = 1
),
cells AS (SELECT * FROM last_entries WHERE {IS_PLANNED}), {SPEEDUP_CTE}
SELECT cluster, size, variant, total_s, peak_ram_mb, steps_s, baseline_s, speedup FROM compared
"""
