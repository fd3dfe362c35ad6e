import pytest
from leavewise.plans import features as FP
from leavewise.plans import profiling as PP

REPORTS = {
    "class_balance": PP.class_balance,
    "segment_rates": PP.segment_rates,
    "class_histograms": PP.class_histograms,
    "class_histograms_shared": PP.class_histograms_shared,
    "correlation_matrix": PP.correlation_matrix,
    "high_risk_segments": PP.high_risk_segments,
    "churned_balances": PP.churned_balances,
    "balanced_weights": PP.balanced_weights,
    "label_projection": PP.label_projection,
    "scoring_features": PP.scoring_features,
    "thresholded_scores": PP.thresholded_scores,
    "median_fill_values": FP.median_fill_values,
    "mode_fill_values": FP.mode_fill_values,
    "standardized_numerics": FP.standardized_numerics,
    "one_hot_requests": FP.one_hot_requests,
    "assembled_requests": FP.assembled_requests,
    "feature_names": FP.feature_names,
    "unseen_categories": FP.unseen_categories,
    "split_assignment": FP.split_assignment,
    "fold_assignment": FP.fold_assignment,
    "scoring_input_check": FP.scoring_input_check,
}


def test_approx_median_rank_within_allowed_error(spark, odd):
    from leavewise.operators.features import numeric_values

    got = {r.feature: r.fill_value for r in FP.approx_median_fill_values(spark, odd).collect()}
    vals = numeric_values(PP.customers(spark, odd), list(got)).collect()
    for f, v in got.items():
        xs = sorted(r.value for r in vals if r.feature == f)
        m = len(xs)
        assert v in xs
        lo, hi = xs.index(v) + 1, m - xs[::-1].index(v)
        assert min(abs(r - m / 2) for r in (lo, hi)) <= 0.001 * m or lo <= m / 2 <= hi, f


def test_exact_median_of_even_count_and_missing(spark):
    from leavewise.operators.features import exact_medians

    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0)], "feature string, value double"
    )
    assert exact_medians(df) == {"a": 2.5, "b": 5.0}


def test_exact_median_of_tied_and_skewed_columns(spark):
    from statistics import median

    from leavewise.operators.features import exact_medians

    columns = {
        "tied": [7.0] * 900 + [float(i) for i in range(100)],
        "two_values": [0.0] * 500 + [1.0] * 500,
        "skewed": [1.5**i for i in range(1001)],
        "negative": [-float(i * i) for i in range(250)],
    }
    df = spark.createDataFrame([(f, v) for f, vs in columns.items() for v in vs], "feature string, value double")
    assert exact_medians(df.repartition(5)) == {f: median(vs) for f, vs in columns.items()}


def test_profile_job_writes_the_four_tables(spark, sf01, tmp_path):
    got = {r.profile: r.rows for r in PP.profile_job(spark, sf01, str(tmp_path / "p")).collect()}
    assert got["class_balance"] == 2 and got["correlation_matrix"] == 81
    assert got["segment_rates"] == PP.segment_rates(spark, sf01).count()
    assert got["class_histograms"] == PP.class_histograms(spark, sf01).count()
