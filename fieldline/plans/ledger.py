"""Batches that are written step by step and can be resumed after any break.

Each step first prepares its rows and writes them aside, then applies them to
the stored tables, and last notes in the ledger what it did for each run. A job
that starts again finds prepared rows complete or not at all, computes only what
is missing, and applies a step again only if it isn't in the ledger. As the
rows to apply are the same as in the first attempt, a table that was half
written ends up as if nothing had happened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldline import session
from fieldline.plans.warehouse import Warehouse

#: The steps of an ingest in order; the first only holds the documents fast.
STEPS = ["documents", "channels", "quarantine", "readings", "rollups", "quality", "run_log"]


class Batch:
    """One batch of documents on its way into the stored tables."""

    def __init__(self, store: Warehouse, batch_id: str):
        self.store = store
        self.batch_id = batch_id
        noted = store.read_with_layout("ledger").where(F.col("batch_id") == batch_id).select("step").distinct()
        self.finished = {r.step for r in noted.collect()}

    def prepared(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows that ``make`` gives, computed in one attempt and read from there in all others."""
        folder = self.store.path(f"batches/{self.batch_id}/{name}")
        path = session.completed_write(self.store.spark, folder)
        if path is None:
            path = f"{folder}/{uuid.uuid4().hex[:12]}"
            make().write.parquet(path)
        return self.store.spark.read.parquet(path)

    def finish(self, step: str, runs: DataFrame, items: DataFrame) -> None:
        """Note a step as done, with the number of its distinct ``items`` in each of the ``runs``."""
        counts = items.distinct().groupBy("run_id").agg(F.count("*").alias("row_count"))
        rows = runs.join(counts, "run_id", "left").select(
            "run_id", F.lit(step).alias("step"), F.lit(STEPS.index(step)).alias("position"), F.coalesce("row_count", F.lit(0)).alias("row_count")
        )
        self.store.replace_partitions("ledger", rows.coalesce(1), batch_id=self.batch_id)
        self.finished.add(step)


def open_batches(store: Warehouse) -> list[str]:
    """Batches that were begun and never finished: at most those of broken-off jobs."""
    steps = store.read_with_layout("ledger").groupBy("batch_id").agg(F.max("position").alias("last"))
    return sorted(r.batch_id for r in steps.where(F.col("last") < len(STEPS) - 1).select("batch_id").collect())


def finished_runs(store: Warehouse) -> DataFrame:
    """run_id of every run whose documents went through all steps."""
    return store.read("ledger").where(F.col("step") == STEPS[-1]).select("run_id").distinct()
