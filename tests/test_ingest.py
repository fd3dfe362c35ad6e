import pytest
from pyspark.sql import functions as F
from leavewise.plans import ingest as I
from leavewise.schema import TRAINING_TYPES

REPORTS = {
    "tokenised_uploads": I.tokenised_uploads,
    "upload_headers": I.upload_headers,
    "ingest_job": I.ingest_job,
    "refreshed_extract": I.refreshed_extract,
}


def test_export_round_trip_is_the_input(spark, sf01):
    back = I.csv_round_trip(spark, sf01)
    src = I.read_table(spark, sf01, "bank_customers")
    def nan_free(df):
        return df.select(
            *[F.nanvl(F.col(c), F.lit(None)).alias(c) if t == "double" else F.col(c) for c, t in TRAINING_TYPES.items()]
        )

    assert back.count() == src.count()
    assert nan_free(back).exceptAll(nan_free(src)).count() == 0
    assert nan_free(src).exceptAll(nan_free(back)).count() == 0


def test_an_extract_can_be_refreshed_in_place(spark, sf01, tmp_path):
    uploads = I.uploads(spark, sf01)
    # A made-up file whose only line names no customer.
    lines = [",".join(TRAINING_TYPES), "1,,Doe,600,France,Male,40,3,0.0,1,1,1,50000.5,0"]
    made_up = spark.createDataFrame([(-1, i + 1, line) for i, line in enumerate(lines)], "upload_id long, line_no int, line string")
    uploads = uploads.unionByName(made_up, allowMissingColumns=True)
    first = I.refresh_extract(spark, I.read_table(spark, sf01, "bank_customers"), uploads, str(tmp_path))
    n = first.count()
    again = I.refresh_extract(spark, first, uploads, str(tmp_path))
    assert again.count() == n == again.select("CustomerId").distinct().count()
    unnamed = spark.read.parquet(f"{tmp_path}/quarantine_lines").where("reason = 'no CustomerId'").collect()
    assert [(r.upload_id, r.line_no) for r in unnamed] == [(-1, 2)]
