"""A small training run from the extract to scored requests, and its inputs' odd cases."""

import pytest
from pyspark.sql import functions as F

from leavewise.operators.sampling import stratified_split
from leavewise.plans import modeling, training
from leavewise.session import stored, work_path
from leavewise.sources.tables import read_table

SMALL = {
    "logreg": {"C": [0.1, 1.0]},
    "random_forest": {"n_estimators": [5], "max_depth": [4]},
    "hgb": {"max_iter": [3], "max_leaf_nodes": [15]},
}


@pytest.fixture(scope="module")
def run(spark, sf01):
    customers = read_table(spark, sf01, "bank_customers").where("CustomerId % 8 = 0")
    out = training.RunPaths(work_path(spark, "small-training"))
    return out, training.train_job(spark, customers, out.root, n_iter=2, folds=2, spaces=SMALL, parallelism=4).collect()


def test_small_training_run_stores_and_selects(spark, run):
    out, summary = run
    assert {r.model_name for r in summary} == set(SMALL) and sum(r.selected for r in summary) == 1
    assert all(0.4 < r.cv_roc_auc < 1 and 0.4 < r.valid_roc_auc < 1 for r in summary)
    best = max(summary, key=lambda r: r.valid_roc_auc)
    assert best.selected
    searched = spark.read.parquet(out.search_results)
    assert searched.count() == 4 and searched.where("mean_cv_auc is null").count() == 0


def test_changed_rows_lead_to_another_stored_run(spark, sf01):
    customers = read_table(spark, sf01, "bank_customers")
    same, changed = customers.repartition(3), customers.withColumn("Age", F.col("Age") + (F.col("RowNumber") == 1).cast("int"))
    roots = [training.run_folder(spark, c).root for c in (customers, same, changed)]
    assert roots[0] == roots[1] != roots[2]


def test_extra_columns_do_not_affect_scores(spark, sf01, run):
    out, _ = run
    requests = read_table(spark, sf01, "scoring_requests").limit(200).cache()
    clash = {c: F.lit("x") for c in ("features", "prediction", "probability", "rawPrediction", "_input", "a.b")}
    plain = training.score_requests(spark, out.best_model, out.best_threshold, requests)
    extra = training.score_requests(spark, out.best_model, out.best_threshold, requests.withColumns(clash))
    assert set(extra.columns) == {*requests.columns, *clash, "churn_proba", "churn_pred"}
    columns = ["request_id", "churn_proba", "churn_pred"]
    assert sorted(plain.select(columns).collect()) == sorted(extra.select(columns).collect())
    assert extra.where("features = 'x' and `a.b` = 'x'").count() == 200


def test_a_later_session_scores_uploaded_files(spark, run):
    out, _ = run
    # Made-up uploads: two name all features, in different orders; the third spells one wrongly.
    names = "CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,HasCrCard,IsActiveMember,EstimatedSalary"
    lines = {
        1: [names, "600,France,Male,40,3,0.0,1,1,1,50000.5", "", "600,France,Male,NA,3,NaN,1,1,1,", "600,France,Male,old,3,0,1,1,1,1", "1,2"],
        2: ["Note," + ",".join(reversed(names.split(","))), '"a, ""b""",50000.5,1,1,1,0.0,3,40,Male,France,600'],
        3: [names.replace("Age", "age"), "600,France,Male,40,3,0.0,1,1,1,50000.5"],
    }
    rows = [(u, i + 1, line) for u, file in lines.items() for i, line in enumerate(file)]
    later = spark.newSession()
    target = training.RunPaths(work_path(spark, "scored-files"))
    scored = training.score_csv_uploads(later, out, later.createDataFrame(rows, "upload_id long, line_no int, line string"), target.root)
    found = {(r.upload_id, r.line_no): r for r in scored.collect()}
    assert set(found) == {(1, 2), (1, 4), (2, 2)}
    assert found[1, 2].churn_proba == found[2, 2].churn_proba and 0 <= found[1, 4].churn_proba <= 1
    assert {(r.upload_id, r.line_no) for r in later.read.parquet(target.quarantine_lines).collect()} == {(1, 5), (1, 6)}
    assert [(r.upload_id, r.missing) for r in later.read.parquet(target.rejected_files).collect()] == [(3, ["Age"])]
    again = later.read.csv(f"{target.files}/upload_id=2", header=True, escape='"').collect()
    assert [(r.Note, float(r.churn_proba), int(r.churn_pred)) for r in again] == [('a, "b"', found[2, 2].churn_proba, found[2, 2].churn_pred)]


def test_a_model_keeps_to_its_own_manifest(spark, sf01):
    customers = read_table(spark, sf01, "bank_customers")
    run = training.store_model_run(spark, customers, work_path(spark, "reduced"), "logreg", modeling.WITHOUT_GENDER_AND_AGE)
    later = spark.newSession()
    requests = read_table(later, sf01, "scoring_requests").limit(300).cache()
    columns = ["request_id", "churn_proba", "churn_pred"]

    def scores(rows):
        return sorted(training.score_requests(later, run.best_model, run.best_threshold, rows, run.feature_schema).select(columns).collect())

    assert scores(requests) == scores(requests.drop("Gender", "Age")) == scores(requests.withColumn("Age", F.lit(None).cast("long")))
    with pytest.raises(ValueError, match="Tenure"):
        scores(requests.drop("Tenure"))


def test_a_retrained_model_is_used_only_if_it_ranks_better(spark, sf01):
    rows = stored(stratified_split(read_table(spark, sf01, "bank_customers").dropDuplicates(["CustomerId"]), "CustomerId", "Exited"), "split")
    train, valid, test = (rows.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test"))
    # Made-up labels that contradict the real ones make a model that ranks badly.
    wrong = train.withColumn("Exited", 1 - F.col("Exited"))
    deployment = work_path(spark, "deployment")
    training.deploy_first_model(spark, wrong, valid, deployment, "logreg")
    bad = training.model_in_use(spark, deployment).root

    won = {r.version: r for r in training.retrain_and_promote(spark.newSession(), train, valid, test, deployment, "logreg").collect()}
    good = training.model_in_use(spark.newSession(), deployment)
    assert won["new"].in_use and not won["current"].in_use and won["new"].roc_auc > 0.7 > won["current"].roc_auc and good.root != bad
    assert won["new"].test_rows == won["current"].test_rows == test.count()

    for data in (wrong, train):  # a worse model, then an equal one
        lost = {r.version: r for r in training.retrain_and_promote(spark, data, valid, test, deployment, "logreg").collect()}
        assert lost["current"].in_use and not lost["new"].in_use and lost["current"].threshold == won["new"].threshold
        assert training.model_in_use(spark, deployment).root == good.root
    one_class = training.retrain_and_promote(spark, train, valid, test.where("Exited = 0"), deployment, "logreg").collect()
    assert [(r.version, r.roc_auc, r.in_use) for r in one_class] == [("current", None, True), ("new", None, False)]
