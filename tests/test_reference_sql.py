"""Every job with reference SQL must return the same rows as DuckDB does
over the same tables. The SQL is written in a different logical shape (period
tables joined by range, correlated subqueries, inequality joins), so it checks
the rewrites the jobs use."""

from pathlib import Path

import pytest

from compare import assert_same
from fieldline import jobs

SQL_DIR = Path(jobs.__file__).parent / "operators" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Jobs that stamp rows with the time of the write: that column is not compared.
WRITE_TIME = {"merge_rollups": "created_at", "backfill_rollups": "created_at"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    if name in WRITE_TIME:
        column = WRITE_TIME[name]
        df = df.drop(column)
        sql = f"SELECT * EXCLUDE ({column}) FROM ({sql})"
    assert_same(df, tables_dir, sql)
