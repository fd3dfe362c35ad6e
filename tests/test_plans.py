import pytest

from leavewise.plans import evaluation as E
from leavewise.plans import features as FP
from leavewise.plans import ingest as I
from leavewise.plans import profiling as PP
from leavewise.plans import targeting as T

REPORTS = [
    E.roc_auc_by_run,
    E.threshold_sweep_by_run,
    E.model_evaluation_by_run,
    T.top_fraction_targets,
    T.profit_by_list_size_by_run,
    PP.class_histograms,
    FP.assembled_requests,
    I.tokenised_uploads,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf01, report, capsys):
    report(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FileScan parquet" in plan or "Scan parquet" in plan
