"""Every query that has a SQL file stating its result, against DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from cartwheel.plans import marts as pm
from cartwheel.plans import quality as pq
from cartwheel.plans import reports as pr
from tests.conftest import assert_same_rows, duck

SQL_ROOT = Path(__file__).resolve().parent.parent / "cartwheel"
RUNNERS = {
    **{n[4:]: getattr(pm, n) for n in dir(pm) if n.startswith("run_")},
    **{n[4:]: getattr(pq, n) for n in dir(pq) if n.startswith("run_")},
    **{n[4:]: getattr(pr, n) for n in dir(pr) if n.startswith("run_")},
}
CASES = sorted(p.stem for p in SQL_ROOT.rglob("*.sql") if p.stem in RUNNERS)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, name, sf):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    sql = next(SQL_ROOT.rglob(f"{name}.sql")).read_text()
    df = RUNNERS[name](spark, source)
    assert_same_rows(df, duck(source), sql)
