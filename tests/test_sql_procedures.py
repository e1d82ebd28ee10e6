"""Procedures called from SQL text store what the DataFrame operators compute."""

import pytest
from compare import normalized

from fieldline import session
from fieldline.plans import sql_procedures
from fieldline.plans.warehouse import Warehouse

AS_OF = "2027-01-01 00:00:00"
CALL = "EXECUTE IMMEDIATE process_sensor_readings USING"


@pytest.fixture
def stores(spark, tables_dir):
    session.prepare(spark)
    names = ["rollups", "quality"]
    return [Warehouse(spark, session.fresh_dir(spark, "store"), tables_dir).import_tables(tables_dir, names) for _ in range(2)]


def test_unknown_grain_stores_nothing(spark, tables_dir, stores):
    store = stores[0]
    sql_procedures.install(spark, tables_dir, store, AS_OF)
    before = normalized(store.read("rollups").collect())
    for channel in ("NULL", "-5"):  # no readings of the second one
        with pytest.raises(Exception, match="unknown grain"):
            spark.sql(f"{CALL} {channel} AS channel_id, 'monthly' AS grain, NULL AS start_at, NULL AS end_at")
    assert normalized(store.read("rollups").collect()) == before
