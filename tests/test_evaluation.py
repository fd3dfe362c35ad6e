import pytest
from leavewise.plans import evaluation as E

REPORTS = [
    "roc_auc_by_run",
    "average_precision_by_run",
    "confusion_matrix_by_run",
    "threshold_metrics_by_run",
    "threshold_sweep_by_run",
    "best_f1_threshold_by_run",
    "roc_curve_by_run",
    "pr_curve_by_run",
    "top_k_recall_by_run",
    "roc_auc_by_segment",
    "select_best_model_by_run",
    "model_evaluation_by_run",
    "metrics_report_by_model",
    "champion_challenger_by_run",
    "challenger_wins_over_time",
]


def test_approx_auc_within_tolerance(spark, odd):
    exact = {(r.batch_id, r.model_name): r.roc_auc for r in E.roc_auc_by_run(spark, odd).collect()}
    got = E.roc_auc_approx_by_run(spark, odd).collect()
    assert got and len(got) == sum(v is not None for v in exact.values())
    for r in got:
        assert abs(r.roc_auc_approx - exact[(r.batch_id, r.model_name)]) <= 0.005
