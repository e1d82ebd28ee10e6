"""Results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldline import session


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder and cut from its
    lineage, for a result that several later steps read."""
    session.shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
