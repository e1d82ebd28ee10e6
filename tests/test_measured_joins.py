"""Joins against rows that are small in their files and large in memory."""

from builders import readings

from fieldline import session
from fieldline.plans.warehouse import Warehouse


def test_only_measured_sides_are_broadcast(spark, tmp_path):
    """The same entries sent again and again, made up for the test, take hardly any room in a file."""
    session.prepare(spark)
    spark.range(900_000).selectExpr("id div 300000 AS entry_id").write.parquet(f"{tmp_path}/sent")
    stored = spark.range(3).withColumnRenamed("id", "entry_id")

    def joined():
        found = stored.join(spark.read.parquet(f"{tmp_path}/sent"), "entry_id", "left")
        rows = len(found.collect())
        return rows, "BroadcastExchange" in found._jdf.queryExecution().executedPlan().toString()

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with session.measured_broadcasts(spark):
        assert joined() == (900_000, False)
    assert joined() == (900_000, True)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_a_stored_date_is_written_as_one_file(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.append("readings", readings(spark, [(1, i, f"2026-12-3{i % 2} 10:00:00", i) for i in range(16)]).repartition(4))
    assert len(list(tmp_path.glob("readings/*/*.parquet"))) == 2 and store.read("readings").count() == 16
