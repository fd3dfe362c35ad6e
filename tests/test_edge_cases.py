from leavewise.operators import features as FE
from leavewise.operators import profile as PR
from leavewise.schema import FeatureSchema

SCHEMA = FeatureSchema(categorical_cols=("cat",), numeric_cols=("x", "const"), key="id", target="y", drop_cols=("id",))


def _frame(spark):
    rows = [
        (1, "b", 1.0, 1.0, 0),
        (2, "b", 2.0, 1.0, 1),
        (3, "a", 3.0, 1.0, 0),
        (4, "a", 10.0, 1.0, 1),
        (5, "c", None, 1.0, 0),
        (6, None, float("nan"), 1.0, 1),
    ]
    return spark.createDataFrame(rows, "id long, cat string, x double, const double, y int")


def test_fill_values_and_encoding(spark):
    fitted = FE.fit_preprocessing(_frame(spark), SCHEMA)
    assert fitted.medians["x"] == 2.5
    assert fitted.modes["cat"] == "a"
    assert list(fitted.categories["cat"]) == ["a", "b", "c"]
    assert fitted.sds["const"] == 1.0
    req = spark.createDataFrame([(7, "zz", 4.0, 1.0), (8, None, None, 1.0)], "id long, cat string, x double, const double")
    out = {r.id: r.features for r in fitted.feature_array(req).collect()}
    assert out[7][2:] == [0.0, 0.0, 0.0]
    assert out[8][2:] == [1.0, 0.0, 0.0]
    assert out[7][1] == 0.0 and out[8][1] == 0.0


def test_constant_column_profiles(spark):
    df = _frame(spark)
    corr = {(r.a, r.b): r.corr for r in PR.correlation_matrix(df, ["x", "const", "y"]).collect()}
    assert corr[("const", "x")] is None and corr[("x", "const")] is None
    assert corr[("x", "x")] == 1.0 and corr[("x", "y")] == corr[("y", "x")]
    hist = PR.class_histograms(df, ["const"], "y").collect()
    assert {(r.bin_lo, r.bin_hi) for r in hist if r.bin == 0} == {(0.5, 0.5 + 1.0 / 10)}
    assert max(r.bin_hi for r in hist) == 1.5


def test_maximum_lands_in_last_bin(spark):
    df = spark.createDataFrame([(i, float(i), 0) for i in range(100)], "id long, x double, y int")
    hist = PR.class_histograms(df, ["x"], "y").collect()
    assert len(hist) == 10 and sum(r.n for r in hist) == 100
    assert [r.n for r in sorted(hist, key=lambda r: r.bin)][-1] == 10


def test_label_projection_fails_on_bad_label(spark):
    from leavewise.plans.profiling import split_label

    bad = spark.createDataFrame([(1, 2)], "id long, Exited int")
    try:
        split_label(bad, "Exited").collect()
    except Exception as e:
        assert "Exited" in str(e)
    else:
        raise AssertionError("a label of 2 must fail")
    ok = split_label(spark.createDataFrame([(1, 1)], "id long, Exited int"), "Exited").first()
    assert ok.label == 1 and "Exited" not in ok.asDict()


def test_missing_training_column_is_named(spark):
    from leavewise.plans.training import validate_training_columns

    df = _frame(spark).withColumnRenamed("x", "age")
    try:
        validate_training_columns(df, FeatureSchema(numeric_cols=("x",), categorical_cols=("cat",), target="y", drop_cols=("id",)))
    except ValueError as e:
        assert "'x'" in str(e) and "age" in str(e)
    else:
        raise AssertionError("a missing column must fail")
