import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from leavewise.session import build_session

TABLES = ("bank_customers", "scoring_requests", "churn_scores", "csv_uploads", "campaign_scenarios")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8)
    yield s


@pytest.fixture(scope="session")
def sf01():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
