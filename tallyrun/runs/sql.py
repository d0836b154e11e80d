"""Reference DuckDB SQL for the run-log queries, used for expected results in tests."""

LABEL_PARTS = """
    if(experiment LIKE '%!_%!_%' ESCAPE '!', split_part(experiment, '_', 1), NULL) AS size,
    if(size IS NULL, NULL, split_part(experiment, '_', 2)) AS cluster,
    experiment[length(size) + length(cluster) + 3:] AS variant"""

IS_PLANNED = "size IN ('100k', '1M', '3M') AND variant IN (SELECT variant_name FROM run_variants)"

LATEST_CTE = """
latest AS (
    SELECT * FROM run_entries
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY saved_at DESC, entry_id DESC) = 1
)"""

READINGS_CTE = """
readings AS (
    SELECT entry_id, reading.key AS step,
        if(isnan(reading.value.elapsed_s), NULL, reading.value.elapsed_s) AS elapsed_s,
        if(isnan(reading.value.ram_mb), NULL, reading.value.ram_mb) AS ram_mb
    FROM (SELECT entry_id, unnest(map_entries(checkpoints)) AS reading FROM run_entries)
),
steps AS (
    SELECT unnest(['1_load', '2_features', '2_cache_prefilter', '3_filter', '3_cache', '4_join',
        '5_groupby', '6_window_rank', '7_write']) AS step, unnest(range(9))::INTEGER AS step_ord
)"""

RUNS_CTE = f"""
labelled AS (
    SELECT entry_id, experiment, saved_at, opts, if(isnan(total_s), NULL, total_s) AS total_s,
        if(isnan(peak_ram_mb), NULL, peak_ram_mb) AS peak_ram_mb, {LABEL_PARTS}
    FROM run_entries
),
runs AS (SELECT * FROM labelled WHERE {IS_PLANNED})"""

CELLS_CTE = f"""{LATEST_CTE}, {RUNS_CTE},
cells AS (SELECT * FROM runs SEMI JOIN latest USING (entry_id))"""

SPEEDUP_CTE = """
compared AS (
    SELECT *, coalesce(baseline_s, 0) / nullif(total_s, 0) AS speedup
    FROM cells
    LEFT JOIN (SELECT cluster, size, total_s AS baseline_s FROM cells WHERE variant = 'baseline')
        USING (cluster, size)
)"""

DISTINCT_RUNS_CTE = """
distinct_runs AS (
    SELECT experiment, saved_at, total_s, min(entry_id) AS entry_id
    FROM run_entries
    WHERE total_s > 0 AND NOT isnan(total_s)
    GROUP BY experiment, saved_at, total_s
)"""

FILE_ENTRIES_CTE = """
file_entries AS (
    SELECT file_id, collected_at, entry_no::INTEGER AS entry_no,
        entry ->> 'experiment' AS experiment,
        (entry ->> 'timestamp')::TIMESTAMP AS saved_at,
        (entry ->> 'total_s')::DOUBLE AS total_s,
        (entry ->> 'peak_ram_mb')::DOUBLE AS peak_ram_mb,
        entry -> 'opts' AS opts,
        coalesce(len(json_keys(entry, '$.checkpoints')), 0)::INTEGER AS n_steps,
        coalesce(list_sum((entry ->> '$.checkpoints.*.elapsed_s')::DOUBLE[]), 0) AS steps_s
    FROM (
        SELECT file_id, collected_at,
            unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (
            SELECT *, if(json_valid(json_text), json_text, '[]') -> '$[*]' AS entries
            FROM run_files
        )
    )
)"""

_SIZE_ORD = "(list_position(['100k', '1M', '3M'], size) - 1)::INTEGER AS size_ord"

_HEAP_READINGS_CTE = f"""{CELLS_CTE}, {READINGS_CTE},
heap AS (
    SELECT cluster, variant, step, step_ord, ram_mb
    FROM cells JOIN readings USING (entry_id) JOIN steps USING (step)
    WHERE size = '3M' AND variant IN ('baseline', 'cache', 'cache_prefilter') AND ram_mb IS NOT NULL
)"""


def _build_variant_comparison_sql(*names: str) -> str:
    totals = ", ".join(
        f"max(total_s) FILTER (variant = '{name}') AS {name}_s" for name in names
    )
    return f"""
WITH {CELLS_CTE}
SELECT cluster, size, {totals},
    first(variant ORDER BY total_s, list_position({list(names)}, variant)) AS fastest
FROM cells
WHERE variant IN {names} AND total_s IS NOT NULL
GROUP BY cluster, size
"""


CACHE_PLACEMENT = _build_variant_comparison_sql("baseline", "cache", "cache_prefilter")

PARTITION_STRATEGIES = _build_variant_comparison_sql(
    "baseline", "repartition", "coalesce", "aqe"
)

TIME_VS_SIZE = f"""
WITH {CELLS_CTE}
SELECT cluster, variant, size, {_SIZE_ORD}, total_s,
    row_number() OVER (PARTITION BY cluster, variant ORDER BY size_ord DESC) = 1 AS is_last
FROM cells
WHERE total_s IS NOT NULL
"""

SPEEDUP_VS_BASELINE = f"""
WITH {CELLS_CTE}, {SPEEDUP_CTE}
SELECT cluster, variant, size, total_s, baseline_s, speedup FROM compared
"""

_UNNEST_VARIANTS = """unnest(
            (SELECT list({'variant': variant_name, 'variant_ord': variant_ord}) FROM run_variants),
            max_depth := 2)"""

SPEEDUP_MATRIX = f"""
WITH {CELLS_CTE}, {SPEEDUP_CTE},
grid AS (SELECT cluster, {_UNNEST_VARIANTS} FROM (SELECT DISTINCT cluster FROM cells))
SELECT cluster, variant, variant_ord,
    max(speedup) FILTER (size = '100k') AS speedup_100k,
    max(speedup) FILTER (size = '1M') AS speedup_1m,
    max(speedup) FILTER (size = '3M') AS speedup_3m
FROM grid LEFT JOIN compared USING (cluster, variant)
GROUP BY cluster, variant, variant_ord
"""

STEP_BREAKDOWN = f"""
WITH {CELLS_CTE}, {READINGS_CTE},
largest AS (SELECT * FROM cells WHERE size = '3M'),
grid AS (
    SELECT *, unnest((SELECT list(steps) FROM steps), max_depth := 2)
    FROM (SELECT cluster, {_UNNEST_VARIANTS} FROM (SELECT DISTINCT cluster FROM largest))
),
stacked AS (
    SELECT cluster, variant, step, step_ord, coalesce(elapsed_s, 0) AS elapsed_s, total_s
    FROM grid LEFT JOIN largest USING (cluster, variant) LEFT JOIN readings USING (entry_id, step)
)
SELECT cluster, variant, step, step_ord, elapsed_s,
    round(sum(elapsed_s) OVER (PARTITION BY cluster, variant ORDER BY step_ord) - elapsed_s, 6)
        AS bottom_s,
    sum(elapsed_s) OVER (PARTITION BY cluster, variant) AS sum_s,
    total_s
FROM stacked
"""

PEAK_RAM_VS_SIZE = f"""
WITH {CELLS_CTE}
SELECT cluster, variant, size, {_SIZE_ORD}, variant_ord, peak_ram_mb
FROM cells JOIN run_variants ON variant = variant_name
WHERE peak_ram_mb IS NOT NULL
"""

RAM_BY_STEP = f"""
WITH {_HEAP_READINGS_CTE}
SELECT *,
    round(ram_mb - lag(ram_mb) OVER (PARTITION BY cluster, variant ORDER BY step_ord), 1)
        AS change_mb
FROM heap
"""

STEP_COVERAGE = f"""
WITH {_HEAP_READINGS_CTE}
SELECT cluster, step, step_ord, count(*)::INTEGER AS n_variants_present
FROM heap
GROUP BY cluster, step, step_ord
"""

RUN_SUMMARY = f"""
WITH {LATEST_CTE}
SELECT experiment, row_number() OVER (ORDER BY experiment) AS line_no, {LABEL_PARTS},
    total_s, peak_ram_mb
FROM latest
"""

FASTEST_VARIANTS = f"""
WITH {CELLS_CTE}
SELECT cluster, size, variant,
    rank() OVER (setup ORDER BY total_s)::INTEGER AS time_rank,
    total_s,
    total_s / min(total_s) OVER setup AS times_best,
    (count(*) OVER setup)::INTEGER AS n_compared
FROM cells
WHERE total_s > 0
WINDOW setup AS (PARTITION BY cluster, size)
QUALIFY time_rank <= 3
"""

VARIANT_LEADERBOARD = f"""
WITH {CELLS_CTE}, {SPEEDUP_CTE}
SELECT size, variant, count(*) AS n_clusters, count(*) FILTER (total_s < baseline_s) AS n_faster,
    geomean(speedup) AS mean_speedup, min(speedup) AS min_speedup, max(speedup) AS max_speedup
FROM compared
WHERE total_s > 0 AND baseline_s > 0
GROUP BY size, variant
"""

CLUSTER_SPEEDUP = f"""
WITH {CELLS_CTE},
single_node AS (
    SELECT size, variant, total_s AS single_node_s FROM cells WHERE cluster = '1dn' AND total_s > 0
)
SELECT cluster, size, variant, datanodes, replication, total_s, single_node_s,
    single_node_s / total_s AS speedup
FROM cells
JOIN storage_clusters ON cluster = cluster_tag
LEFT JOIN single_node USING (size, variant)
WHERE total_s > 0 AND cluster <> '1dn'
"""

CACHE_PAYOFF = f"""
WITH {CELLS_CTE}, {READINGS_CTE},
seconds AS (
    SELECT cluster, size, variant, peak_ram_mb,
        coalesce(sum(elapsed_s) FILTER (
            step = if(variant = 'cache', '3_cache', '2_cache_prefilter')), 0) AS fill_s,
        coalesce(sum(elapsed_s) FILTER (step = '3_filter'), 0) AS filter_s,
        coalesce(sum(elapsed_s) FILTER (
            step IN ('4_join', '5_groupby', '6_window_rank', '7_write')), 0) AS later_s
    FROM cells LEFT JOIN readings USING (entry_id)
    GROUP BY cluster, size, variant, peak_ram_mb
)
SELECT cluster, size, own.variant, own.fill_s,
    round(base.later_s - own.later_s
        + if(own.variant = 'cache', 0, base.filter_s - own.filter_s), 3) AS saved_s,
    round(saved_s - own.fill_s, 3) AS net_s,
    round(own.peak_ram_mb - base.peak_ram_mb, 1) AS extra_ram_mb
FROM seconds own JOIN seconds base USING (cluster, size)
WHERE own.variant IN ('cache', 'cache_prefilter') AND base.variant = 'baseline'
"""

TIME_MEMORY_FRONTIER = f"""
WITH {CELLS_CTE},
used AS (SELECT * FROM cells WHERE total_s > 0 AND peak_ram_mb > 0),
beats AS (
    SELECT winner.entry_id AS winner_id, loser.entry_id AS loser_id
    FROM used winner JOIN used loser USING (cluster, size)
    WHERE winner.total_s <= loser.total_s AND winner.peak_ram_mb <= loser.peak_ram_mb
        AND (winner.total_s < loser.total_s OR winner.peak_ram_mb < loser.peak_ram_mb)
)
SELECT cluster, size, variant, total_s, peak_ram_mb,
    (SELECT count(*) FROM beats WHERE winner_id = entry_id)::INTEGER AS n_beaten
FROM used
WHERE entry_id NOT IN (SELECT loser_id FROM beats)
"""

ACTIVE_OPTIONS = """
SELECT * FROM (
    SELECT entry_id,
        unnest(['cache', 'cache_prefilter', 'broadcast', 'repartition', 'coalesce', 'aqe'])
            AS option_name,
        experiment,
        unnest([opts.cache::INTEGER, opts.cache_prefilter::INTEGER, opts.broadcast::INTEGER,
            opts.repartition, opts.coalesce, opts.aqe::INTEGER]) AS option_value
    FROM run_entries
)
WHERE option_value <> 0
"""

RUN_STEP_ROWS = f"""
WITH {READINGS_CTE}
SELECT entry_id, step, experiment, step_ord, coalesce(elapsed_s, 0) AS elapsed_s, ram_mb,
    max(ram_mb) OVER (PARTITION BY entry_id) AS max_ram_mb,
    coalesce(ram_mb = max_ram_mb, false) AS is_peak
FROM readings JOIN run_entries USING (entry_id) LEFT JOIN steps USING (step)
"""

RUN_ENTRY_AUDIT = f"""
WITH {RUNS_CTE}, {READINGS_CTE},
recorded AS (
    SELECT entry_id, sum(elapsed_s) AS steps_s, max(ram_mb) AS max_ram_mb,
        count(step_ord) FILTER (step NOT LIKE '%cache%') AS n_required
    FROM readings LEFT JOIN steps USING (step)
    GROUP BY entry_id
),
checked AS (
    SELECT entry_id, unnest([
        if(size IS NULL, 'bad_label', NULL),
        if(size IS NOT NULL AND NOT ({IS_PLANNED}), 'unplanned', NULL),
        if(plan.opts IS NOT NULL AND run.opts IS DISTINCT FROM plan.opts, 'options_differ', NULL),
        if(run.opts.cache AND run.opts.cache_prefilter
            OR run.opts.repartition > 0 AND (run.opts.aqe OR run.opts.coalesce > 0),
            'options_conflict', NULL),
        if(coalesce(n_required, 0) < 7, 'missing_step', NULL),
        if(peak_ram_mb IS DISTINCT FROM max_ram_mb, 'peak_differs', NULL),
        if(coalesce(total_s, 0) <= 0 OR total_s < steps_s - 0.0055, 'bad_total', NULL)
    ]) AS problem
    FROM labelled run
    LEFT JOIN run_variants plan ON variant = variant_name
    LEFT JOIN recorded USING (entry_id)
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

BOTTLENECK_STEPS = f"""
WITH {RUNS_CTE}, {READINGS_CTE},
slowest AS (
    SELECT size, variant, first(step ORDER BY elapsed_s DESC, step) AS step,
        max(elapsed_s) / sum(elapsed_s) AS share
    FROM runs JOIN readings USING (entry_id)
    WHERE elapsed_s > 0
    GROUP BY entry_id, size, variant
)
SELECT size, variant, step, count(*) AS n_runs, avg(share) AS mean_share,
    count(*) / sum(count(*)) OVER (PARTITION BY size, variant) AS run_share
FROM slowest
GROUP BY size, variant, step
"""

RERUN_VARIABILITY = f"""
WITH {DISTINCT_RUNS_CTE}
SELECT experiment, count(*) AS n_runs, avg(total_s) AS mean_s, median(total_s) AS median_s,
    stddev_samp(total_s) AS stddev_s, min(total_s) AS min_s, max(total_s) AS max_s
FROM distinct_runs
GROUP BY experiment
"""

RUN_REGRESSIONS = f"""
WITH {DISTINCT_RUNS_CTE}
SELECT entry_id, experiment, total_s,
    (count(*) OVER history)::INTEGER AS n_history,
    median(total_s) OVER history AS usual_s,
    total_s / usual_s AS slowdown
FROM distinct_runs
WINDOW history AS (
    PARTITION BY experiment ORDER BY saved_at, entry_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY n_history > 0
"""

OVERLAPPING_RUNS = f"""
WITH {DISTINCT_RUNS_CTE},
spans AS (
    SELECT entry_id, {LABEL_PARTS},
        saved_at - to_microseconds((total_s * 1000)::BIGINT * 1000) AS started_at, saved_at
    FROM distinct_runs
)
SELECT own.entry_id, cluster, own.started_at, own.saved_at, count(*) AS n_overlapping
FROM spans own JOIN spans other USING (cluster)
WHERE own.entry_id <> other.entry_id
    AND own.started_at < other.saved_at AND other.started_at < own.saved_at
GROUP BY ALL
"""

RECORDED_RUNS = """
WITH timed_steps AS (
    SELECT *,
        round(date_diff('microsecond', started_at, ended_at) * 0.000001, 3) AS elapsed_s,
        round((heap_total_bytes - heap_free_bytes) * 10 / 1048576) / 10 AS ram_mb
    FROM (SELECT DISTINCT * FROM step_samples)
)
SELECT run_id, min(experiment) AS experiment, max(ended_at) AS saved_at,
    round(date_diff('microsecond', min(started_at), max(ended_at)) * 0.000001, 3)::DOUBLE
        AS total_s,
    count(*)::INTEGER AS n_steps, sum(elapsed_s)::DOUBLE AS steps_s, max(ram_mb) AS peak_ram_mb
FROM timed_steps
GROUP BY run_id
HAVING bool_or(step = '7_write')
"""

CURRENT_RUN_LOG = f"""
WITH {LATEST_CTE}
SELECT experiment, entry_id, saved_at, total_s, peak_ram_mb,
    coalesce(cardinality(checkpoints), 0)::INTEGER AS n_steps
FROM latest
"""

LOADED_FILE_ENTRIES = f"""
WITH {FILE_ENTRIES_CTE}
SELECT file_id, entry_no, experiment, saved_at, total_s, peak_ram_mb,
    (opts ->> 'cache')::BOOLEAN AS opt_cache,
    (opts ->> 'cache_prefilter')::BOOLEAN AS opt_cache_prefilter,
    (opts ->> 'broadcast')::BOOLEAN AS opt_broadcast,
    (opts ->> 'repartition')::INTEGER AS opt_repartition,
    (opts ->> 'coalesce')::INTEGER AS opt_coalesce,
    (opts ->> 'aqe')::BOOLEAN AS opt_aqe,
    n_steps, steps_s
FROM file_entries
"""

MERGED_RUN_LOG = f"""
WITH {LATEST_CTE}, {FILE_ENTRIES_CTE},
contenders AS (
    SELECT experiment, saved_at, total_s, peak_ram_mb, NULL AS file_id, NULL AS entry_no FROM latest
    UNION ALL
    SELECT experiment, saved_at, total_s, peak_ram_mb, file_id, entry_no
    FROM file_entries
    WHERE experiment IS NOT NULL AND saved_at IS NOT NULL
)
SELECT experiment,
    CASE WHEN file_id IS NULL THEN 'kept'
        WHEN experiment IN (SELECT experiment FROM latest) THEN 'updated'
        ELSE 'inserted' END AS action,
    saved_at, total_s, peak_ram_mb, file_id
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY experiment ORDER BY saved_at DESC, file_id DESC NULLS FIRST, entry_no DESC) = 1
"""

OPTION_EFFECTS = f"""
WITH {CELLS_CTE},
settings AS (
    SELECT variant_name,
        unnest(['cache', 'cache_prefilter', 'broadcast', 'repartition', 'coalesce', 'aqe'])
            AS option_name,
        unnest([opts.cache::INT, opts.cache_prefilter::INT, opts.broadcast::INT, opts.repartition,
            opts.coalesce, opts.aqe::INT]) AS setting
    FROM run_variants
),
switches AS (
    SELECT before.variant_name AS variant_off, after.variant_name AS variant_on,
        min(option_name) AS option_name
    FROM settings before JOIN settings after USING (option_name)
    WHERE before.setting <> after.setting
    GROUP BY 1, 2
    HAVING count(*) = 1 AND max(before.setting) = 0
)
SELECT after.size, option_name, count(*) AS n_compared,
    count(*) FILTER (after.total_s < before.total_s) AS n_faster,
    geomean(before.total_s / after.total_s) AS mean_speedup
FROM switches
JOIN cells after ON after.variant = variant_on
JOIN cells before
    ON before.variant = variant_off AND before.cluster = after.cluster AND before.size = after.size
WHERE before.total_s > 0 AND after.total_s > 0
GROUP BY 1, 2
"""

STEP_GAINS = f"""
WITH {CELLS_CTE}, {READINGS_CTE},
seconds AS (
    SELECT cluster, size, variant, step, step_ord, coalesce(elapsed_s, 0) AS seconds
    FROM (SELECT *, unnest((SELECT list(steps) FROM steps), recursive := true) FROM cells)
    LEFT JOIN readings USING (entry_id, step)
    QUALIFY max(elapsed_s) OVER (PARTITION BY entry_id) > 0
)
SELECT size, own.variant, step, step_ord, count(*) AS n_clusters, avg(own.seconds) AS mean_s,
    avg(base.seconds) AS baseline_s, baseline_s - mean_s AS saved_s
FROM seconds own JOIN seconds base USING (cluster, size, step, step_ord)
WHERE base.variant = 'baseline' AND own.variant <> 'baseline'
GROUP BY 1, 2, 3, 4
"""
