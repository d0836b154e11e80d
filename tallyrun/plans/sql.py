"""DuckDB reference SQL for the plan queries, used by the tests to verify their results."""

MATRIX_CTE = """
matrix AS (
    SELECT *, concat_ws('_', size, cluster, variant_name) AS experiment
    FROM (
        SELECT *, unnest((SELECT list(run_variants) FROM run_variants), max_depth := 2)
        FROM (
            SELECT cluster_tag AS cluster, unnest(['100k', '1M', '3M']) AS size,
                unnest([100000, 1000000, 3000000])::BIGINT AS n_rows
            FROM storage_clusters
        )
    )
)"""

EXPERIMENT_MATRIX_PLAN = f"""
WITH {MATRIX_CTE}
SELECT size, cluster, variant_name AS variant, experiment, n_rows,
    row_number() OVER (ORDER BY n_rows, cluster, variant_ord) AS run_order,
    concat_ws(' ',
        CASE WHEN opts.cache THEN '--cache' END,
        CASE WHEN opts.cache_prefilter THEN '--cache-prefilter' END,
        CASE WHEN opts.broadcast THEN '--broadcast' END,
        CASE WHEN opts.repartition > 0 THEN '--repartition ' || opts.repartition END,
        CASE WHEN opts.coalesce > 0 THEN '--coalesce ' || opts.coalesce END,
        CASE WHEN opts.aqe THEN '--aqe' END) AS flags
FROM matrix
"""

MATRIX_RESUME_POINTS = f"""
WITH {MATRIX_CTE},
done AS (SELECT experiment, max(saved_at) AS saved_at FROM run_entries GROUP BY experiment)
SELECT cluster, size,
    count(saved_at)::INTEGER AS n_done,
    count(*) FILTER (saved_at IS NULL)::INTEGER AS n_missing,
    coalesce(string_agg(variant_name, ',' ORDER BY variant_ord) FILTER (saved_at IS NULL), '')
        AS missing_variants,
    arg_min(variant_name, variant_ord) FILTER (saved_at IS NULL) AS next_variant,
    max(saved_at) AS last_saved_at
FROM matrix LEFT JOIN done USING (experiment)
GROUP BY cluster, size
"""
