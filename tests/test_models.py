"""Test the models against brute-force reference fits and evaluate them on holdout data."""

from collections import Counter
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyrun import schemas
from tallyrun.models import demand, queries, run_costs, segments, variant_choice
from tallyrun.plans.options import (
    STANDARD_VARIANTS,
    ExecutionOptions,
    Variant,
    variant_names,
)
from tallyrun.plans.sizes import SIZES
from tallyrun.plans.steps import REQUIRED_STEPS
from tallyrun.runs.selection import get_latest_cells, filter_planned_runs
from tallyrun.runs.sql import CELLS_CTE, RUNS_CTE, SPEEDUP_CTE
from tallyrun.sales.rows import complete_rows
from tallyrun.sales.sql import TRANSACTIONS_CTE
from tallyrun.sources.tables import read_table
from tests import odd_tables
from tests.compare import assert_same_rows, query_pandas, query_rows

VARIANT_NAMES = variant_names(STANDARD_VARIANTS)


def load_timed_cells(data_dir):
    return query_pandas(
        data_dir, f"WITH {CELLS_CTE}, {SPEEDUP_CTE} FROM compared WHERE total_s > 0"
    )


def load_runs_with_metric(data_dir, metric):
    sql = f"WITH {RUNS_CTE} FROM runs WHERE {metric} > 0 ORDER BY saved_at, entry_id"
    return query_pandas(data_dir, sql)


def test_cluster_slowness_matches_full_least_squares(spark, data_dir):
    runs = load_runs_with_metric(data_dir, "total_s")
    clusters = pd.get_dummies(runs.cluster, dtype=float)
    design = np.hstack(
        [clusters, pd.get_dummies(runs["size"] + runs.variant, dtype=float)]
    )
    penalty = np.eye(clusters.shape[1], design.shape[1])
    target = np.concatenate([np.log(runs.total_s), np.zeros(len(penalty))])
    coefficients = np.linalg.lstsq(np.vstack([design, penalty]), target)[0]
    expected = zip(
        clusters.columns, map(int, clusters.sum()), np.exp(coefficients).tolist()
    )
    assert_same_rows(queries.cluster_slowness(spark, data_dir), expected)


def check_and_join_predictions(predictions_df, runs):
    """Join predictions to runs, asserting that the holdout set is exactly the latest 20%."""
    predictions = predictions_df.toPandas().drop(columns="total_s", errors="ignore")
    assert sorted(predictions.entry_id) == sorted(runs.entry_id)
    joined = runs.merge(predictions, on="entry_id")
    assert list(joined.held_out) == [
        i >= len(runs) - len(runs) // 5 for i in range(len(runs))
    ]
    return joined


def test_predicts_run_time_and_heap_risk_for_every_run(spark, data_dir):
    times = check_and_join_predictions(
        queries.run_time_model(spark, data_dir),
        load_runs_with_metric(data_dir, "total_s"),
    )
    assert times.predicted_s.between(0, np.inf, inclusive="neither").all()
    risk_df = queries.heap_pressure_model(spark, data_dir)
    risks = check_and_join_predictions(
        risk_df, load_runs_with_metric(data_dir, "peak_ram_mb")
    )
    assert risks.risk.between(0, 1).all() and list(risks.is_high) == list(
        risks.peak_ram_mb > 768
    )


def test_run_time_model_outperforms_per_size_mean(spark, sample_dir):
    runs = check_and_join_predictions(
        queries.run_time_model(spark, sample_dir),
        load_runs_with_metric(sample_dir, "total_s"),
    )
    log_times = np.log(runs.total_s)
    is_holdout = runs.held_out
    baseline = runs["size"].map(log_times[~is_holdout].groupby(runs["size"]).mean())
    mae, baseline_mae = (
        (pred - log_times)[is_holdout].abs().mean()
        for pred in (np.log(runs.predicted_s), baseline)
    )
    assert mae <= 0.6 * baseline_mae


def test_heap_risk_model_outperforms_base_rate(spark, sample_dir):
    risk_df = queries.heap_pressure_model(spark, sample_dir)
    runs = check_and_join_predictions(
        risk_df, load_runs_with_metric(sample_dir, "peak_ram_mb")
    )
    holdout = runs[runs.held_out]
    base_rate = runs.is_high[~runs.held_out].mean()
    brier, baseline_brier = (
        ((pred - holdout.is_high) ** 2).mean() for pred in (holdout.risk, base_rate)
    )
    assert brier <= 0.6 * baseline_brier


def test_holdout_times_do_not_leak_into_predictions(spark, tiny_dir):
    runs_df = filter_planned_runs(read_table(spark, tiny_dir, "run_entries"))
    clusters_df = read_table(spark, tiny_dir, "storage_clusters")
    expected = (
        run_costs.predict_run_times(runs_df, clusters_df, STANDARD_VARIANTS)
        .drop("total_s")
        .collect()
    )
    is_holdout = F.col("entry_id").isin(
        [row.entry_id for row in expected if row.held_out]
    )
    perturbed_df = runs_df.withColumn(
        "total_s", F.col("total_s") * F.when(is_holdout, 50).otherwise(1)
    )
    actual_df = run_costs.predict_run_times(
        perturbed_df, clusters_df, STANDARD_VARIANTS
    ).drop("total_s")
    assert_same_rows(actual_df, expected)


def test_variant_strengths_reproduce_pairwise_win_totals(spark, data_dir):
    wins = Counter(
        {
            (size, a, b): 0.5
            for size in SIZES
            for a in VARIANT_NAMES
            for b in VARIANT_NAMES
            if a != b
        }
    )
    for (_, size), cells in load_timed_cells(data_dir).groupby(["cluster", "size"]):
        for left, right in combinations(cells.itertuples(), 2):
            outcome = (
                0.5 if left.total_s == right.total_s else left.total_s < right.total_s
            )
            wins[size, left.variant, right.variant] += outcome
            wins[size, right.variant, left.variant] += 1 - outcome

    ratings = queries.variant_strengths(spark, data_dir).collect()
    strengths = {(row.size, row.variant): row.strength for row in ratings}
    assert len(ratings) == len(strengths) == 36 and min(strengths.values()) > 0
    for size, name, n_matches, n_wins, strength in ratings:
        matches = {
            other: wins[size, name, other] + wins[size, other, name]
            for other in VARIANT_NAMES
        }
        assert n_matches == sum(matches.values())
        assert n_wins == sum(wins[size, name, other] for other in VARIANT_NAMES)
        expected = sum(
            n * strength / (strength + strengths[size, o]) for o, n in matches.items()
        )
        assert expected == pytest.approx(n_wins, rel=1e-9)
        assert sum(strengths[size, other] for other in VARIANT_NAMES) == pytest.approx(
            1
        )


def test_bradley_terry_converges_on_one_sided_results():
    wins = np.triu(np.full((12, 12), 1e9), 1) + 0.5 * (1 - np.eye(12))
    strength = variant_choice.fit_bradley_terry(wins)
    expected = (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
    assert expected.sum(axis=1) == pytest.approx(wins.sum(axis=1), rel=1e-9)


def test_shortlist_matches_greedy_set_cover(spark, data_dir):
    coverage = {name: set() for name in VARIANT_NAMES}
    for setup, cells in load_timed_cells(data_dir).groupby(["cluster", "size"]):
        total_ms = (cells.total_s * 1000).round()
        for name in cells.variant[total_ms * 100 <= total_ms.min() * 105]:
            coverage[name].add(setup)
    setups, covered, expected = set().union(*coverage.values()), set(), []
    while covered != setups:
        best = max(VARIANT_NAMES, key=lambda name: len(coverage[name] - covered))
        newly_covered = coverage[best] - covered
        covered |= newly_covered
        expected.append(
            (best, len(expected) + 1, len(newly_covered), len(covered) / len(setups))
        )
    assert_same_rows(queries.variant_shortlist(spark, data_dir), expected)


def test_shortlist_supports_any_number_of_variants(spark):
    variants = [Variant(f"v{i}", i, ExecutionOptions()) for i in range(40)]
    fastest_by_cluster = [(39, 5), (39, 6), (39,), (33, 32), (32, 33), (0,)]
    cells = [
        (str(cluster), "1M", name, 1.0 if i in fastest else 2.0)
        for cluster, fastest in enumerate(fastest_by_cluster)
        for name, i, _ in variants
    ]
    cells = spark.createDataFrame(cells, ["cluster", "size", "variant", "total_s"])
    expected = [("v39", 1, 3, 3 / 6), ("v32", 2, 2, 5 / 6), ("v0", 3, 1, 1.0)]
    assert_same_rows(variant_choice.shortlist_variants(cells, variants), expected)


def test_recommended_variants_ran_on_cluster_and_are_comparable_to_best_on_average(
    spark, data_dir
):
    cells = load_timed_cells(data_dir).query("baseline_s > 0")
    mean_log_speedup = (
        np.log(cells.speedup).groupby([cells["size"], cells.variant]).transform("mean")
    )
    recommendations = sorted(queries.strategy_recommender(spark, data_dir).collect())
    log_ratios = []
    setups = cells.groupby(["cluster", "size"])
    for row, (setup, candidates) in zip(recommendations, setups, strict=True):
        run_times = dict(zip(candidates.variant, candidates.total_s))
        assert (row[:2], row.best_s) == (setup, min(run_times.values()))
        assert row.times_best == run_times[row.recommended] / row.best_s
        reference_s = candidates.total_s[mean_log_speedup[candidates.index].idxmax()]
        log_ratios.append(np.log(run_times[row.recommended] / reference_s))
    assert len(log_ratios) < 100 or np.exp(np.mean(log_ratios)) <= 1.05


def test_target_cluster_timings_do_not_leak_into_recommendation(spark, tiny_dir):
    cells_df = get_latest_cells(read_table(spark, tiny_dir, "run_entries"))
    clusters_df = read_table(spark, tiny_dir, "storage_clusters")
    is_target = (F.col("cluster") == "3dn") & (F.col("variant") != "baseline")
    perturbed_df = cells_df.withColumn(
        "total_s", F.pow("total_s", F.when(is_target, -3).otherwise(1))
    )
    before_df, after_df = (
        variant_choice.recommend_variants(df.where("total_s < 1e9"), clusters_df).where(
            "cluster = '3dn'"
        )
        for df in (cells_df, perturbed_df)
    )
    assert before_df.count() == 3
    columns = ("size", "recommended")
    assert_same_rows(after_df.select(*columns), before_df.select(*columns).collect())


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = np.random.default_rng(5)
    entries = []
    for entry_id in range(200):
        time_scale = rng.lognormal(0, 0.4)
        steps = {
            step: {
                "elapsed_s": time_scale * rng.lognormal(2, 0.05),
                "ram_mb": rng.lognormal(6, 0.05),
            }
            for step in REQUIRED_STEPS
        }
        total_s = sum(reading["elapsed_s"] for reading in steps.values())
        options = asdict(ExecutionOptions())
        entries.append(
            (entry_id, "1M_c_baseline", odd_tables.START, total_s, 1.0, options, steps)
        )
    entries[0][-1]["4_join"]["elapsed_s"] *= 2
    entries[1][-1]["5_groupby"]["ram_mb"] *= 2
    entries[2][-1].clear()
    data_dir = odd_tables.write_tables(tmp_path, run_entries=entries)

    scores = (
        queries.run_anomaly_scores(spark, data_dir).orderBy(F.desc("score")).collect()
    )
    worst_signals = {row.entry_id: row.worst_signal for row in scores[:2]}
    assert worst_signals == {0: "4_join time share", 1: "5_groupby heap"}
    assert {row.entry_id for row in scores if row.is_suspect} == {0, 1, 2}


def test_every_planned_run_has_finite_anomaly_score(spark, data_dir):
    scores = queries.run_anomaly_scores(spark, data_dir).collect()
    expected = query_rows(data_dir, f"WITH {RUNS_CTE} SELECT entry_id FROM runs")
    assert_same_rows([row[:1] for row in scores], expected)
    assert all(0 <= row.score < np.inf and row.is_suspect is not None for row in scores)


def test_discount_response_matches_least_squares(spark, data_dir):
    transactions = query_pandas(
        data_dir,
        f"""WITH {TRANSACTIONS_CTE} FROM featured SEMI JOIN category_meta USING (category)
        WHERE price > 0 AND quantity > 0""",
    )
    expected = []
    for category, rows in transactions.groupby("category"):
        design = np.column_stack(
            [np.ones(len(rows)), rows.discount, np.log(rows.price)]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, rows.quantity)
        r_squared = 1 - rss / (len(rows) * rows.quantity.var(ddof=0))
        expected.append((category, len(rows), *coefficients.tolist(), float(r_squared)))
    assert_same_rows(queries.discount_response_model(spark, data_dir), expected)


def test_discount_response_is_null_when_underdetermined(spark):
    cases = {
        "two rows": [(1, 2.0, 0.1), (2, 3.0, 0.3)],
        "one price": [(n, 7.77, n / 10) for n in range(1, 8)],
        "collinear": [(n % 3 + 1, 2.0**n, n / 10) for n in range(1, 6)],
        "flat": [(4, 1.0, 0.1), (4, 2.0, 0.1), (4, 2.0, 0.3)],
    }
    rows = [
        (1, 1, *point, name, "card", "North") for name in cases for point in cases[name]
    ]
    actual_df = demand.fit_discount_response(
        spark.createDataFrame(rows, schemas.TRANSACTION_SCHEMA),
        spark.createDataFrame(
            [(name, "any", "A") for name in cases], schemas.CATEGORY_META_SCHEMA
        ),
    )
    underdetermined = [
        (name, len(cases[name]), *[None] * 4) for name in list(cases)[:3]
    ]
    assert_same_rows(actual_df, [*underdetermined, ("flat", 3, 4.0, 0.0, 0.0, None)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_users_are_close_to_segment_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"WITH {TRANSACTIONS_CTE} FROM featured LEFT JOIN category_meta USING (category)"
    purchases = query_pandas(data_dir, sql)
    profiles = pd.crosstab(
        purchases.user_id, purchases.vertical.fillna(""), normalize="index"
    )
    users = (
        queries.user_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert users.tx_count.to_dict() == purchases.user_id.value_counts().to_dict()
    assert set(users.segment) == set(range(6))

    centroids = profiles.groupby(users.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert users.distance.to_numpy() == pytest.approx(
        distances[range(len(users)), users.segment]
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.99
    assert (users.distance**2).mean() <= 0.5 * profiles.var(ddof=0).sum()


def test_segments_are_independent_of_partitioning(spark, tiny_dir):
    complete_df = complete_rows(read_table(spark, tiny_dir, "shop_transactions"))
    category_meta_df = read_table(spark, tiny_dir, "category_meta")
    assert_same_rows(
        segments.segment_users(complete_df.repartition(5), category_meta_df),
        segments.segment_users(complete_df, category_meta_df).collect(),
    )


@pytest.mark.parametrize("n_users", [0, 3])
def test_each_profile_is_a_centroid_when_fewer_profiles_than_segments(
    spark, tmp_path, n_users
):
    rows = [(user, 1, 1, 1.0, 0.0, "Books", "card", "North") for user in range(n_users)]
    users_df = queries.user_segments(
        spark, odd_tables.write_tables(tmp_path, shop_transactions=rows)
    )
    assert_same_rows(users_df, [(user, 1, 0, 0.0) for user in range(n_users)])


def load_products_by_user(data_dir, condition):
    sql = f"WITH {TRANSACTIONS_CTE} SELECT user_id, list(product_id) FROM featured WHERE {condition} GROUP BY 1"
    return {user: set(products) for user, products in query_rows(data_dir, sql)}


def check_and_collect_recommendations(spark, data_dir):
    """Return recommendations by user, asserting five unpurchased products each (or all, if fewer)."""
    purchased = load_products_by_user(data_dir, "discount > 0.1")
    catalog = set().union(*purchased.values())
    recommendations = {user: [] for user in purchased}
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    for user, rows in recommendations.items():
        candidates = catalog - purchased[user]
        scores = [row.score for row in rows]
        assert [row.place for row in rows] == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        user: {row.product_id for row in rows} for user, rows in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    purchased = load_products_by_user(sample_dir, "discount > 0.1")
    holdout = load_products_by_user(sample_dir, "discount <= 0.1")
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, recommended in check_and_collect_recommendations(
        spark, sample_dir
    ).items():
        baseline = [product for product in popular if product not in purchased[user]][
            :5
        ]
        hits += len(holdout.get(user, set()) & recommended)
        baseline_hits += len(holdout.get(user, set()) & set(baseline))
    assert hits > 1.1 * baseline_hits


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_recommends_unpurchased_products_to_every_user(spark, request, folder):
    check_and_collect_recommendations(spark, request.getfixturevalue(folder))


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark, tmp_path):
    purchased = {1: range(300), 2: range(298), 3: [0]}
    rows = [
        (u, p, 1, 1.0, 0.2, f"c{u}", "card", "North")
        for u in purchased
        for p in purchased[u]
    ]
    recommendations = check_and_collect_recommendations(
        spark, odd_tables.write_tables(tmp_path, shop_transactions=rows)
    )
    assert (recommendations[1], recommendations[2]) == (set(), {298, 299})
