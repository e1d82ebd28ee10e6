"""A folder of partitioned Parquet tables with their declared schemas.

Layout (partition columns are derived, never stored twice):

- ``readings`` by ``reading_date`` (UTC date of created_at), so scans of a
  time range prune whole days;
- ``rollups`` by ``aggregation_type`` and ``period_date``, so a merge
  rewrites only the periods it touched;
- ``quality`` by ``batch_id``, so a replayed batch overwrites its own rows
  instead of appending them twice;
- ``run_log`` by ``run_id``, so a run's rows are merged without reading others;
- ``polls``, ``positions``, ``new_entries`` and ``uptime`` by the ``batch_id`` of
  their micro-batch;
- ``hourly_states`` and ``channel_states`` by the ``batch_id`` that they sum up;
- ``ledger`` by ``batch_id`` and ``step``: what each finished step of a batch did;
- ``channels`` unpartitioned: one row per device;
- ``document_quarantine`` unpartitioned: unusable documents with their bodies;
- ``archive`` like ``readings``; ``quarantine`` and ``rejected_channels``
  by ``batch_id``.

Writes go through Spark's writers only. A table rewritten from its own
contents is first cut from its lineage with ``checkpoint()`` into the
cluster's checkpoint folder, because Spark refuses to overwrite a path it is
reading from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldline import schemas, session
from fieldline.operators import states
from fieldline.sources import tables as flat

QUARANTINE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
REJECTED_CHANNELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)
DOCUMENT_QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def _columns(**types: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


POLLS = _columns(
    doc_id="long", channel_id="long", polled_at="timestamp", succeeded="boolean",
    position_before="long", position_after="long", delivered="long", entry_gap="long",
)
POSITIONS = _columns(channel_id="long", position="long")
NEW_ENTRIES = T.StructType(
    [f for f in schemas.READINGS.fields if f.name != "imported_at"]
    + [T.StructField("doc_id", T.LongType()), T.StructField("polled_at", T.TimestampType())]
)
UPTIME = _columns(channel_id="long", first_reading="timestamp", last_reading="timestamp", readings="long")
HOURLY_STATES = _columns(
    channel_id="long", hour="timestamp", field_no="integer", value_count="long",
    min_value="decimal(18,6)", max_value="decimal(18,6)", **{s: "long" for s in states.SUMS},
)
CHANNEL_STATES = _columns(
    channel_id="long", reading_count="long", first_reading="timestamp", last_reading="timestamp",
    last_entry_id="long", last_entry_at="timestamp", **{c: "decimal(18,6)" for c in schemas.FIELDS},
)
LEDGER = _columns(run_id="long", step="string", position="integer", row_count="long")

SCHEMAS = {**schemas.TABLES, "ledger": LEDGER, "polls": POLLS, "positions": POSITIONS, "new_entries": NEW_ENTRIES,
           "uptime": UPTIME, "hourly_states": HOURLY_STATES, "channel_states": CHANNEL_STATES, "archive": schemas.READINGS, "quarantine": QUARANTINE, "rejected_channels": REJECTED_CHANNELS, "document_quarantine": DOCUMENT_QUARANTINE}

# Partition columns of each table, with how they are derived and typed.
LAYOUT = {
    "readings": [("reading_date", lambda: F.to_date("created_at"), T.DateType())],
    "archive": [("reading_date", lambda: F.to_date("created_at"), T.DateType())],
    "rollups": [
        ("aggregation_type", lambda: F.col("aggregation_type"), T.StringType()),
        ("period_date", lambda: F.to_date("period_start"), T.DateType()),
    ],
    "quality": [("batch_id", None, T.StringType())],
    "quarantine": [("batch_id", None, T.StringType())],
    "rejected_channels": [("batch_id", None, T.StringType())],
    "run_log": [("run_id", lambda: F.col("run_id"), T.LongType())],
    "uptime": [("batch_id", None, T.StringType())],
    "hourly_states": [("batch_id", None, T.StringType())],
    "channel_states": [("batch_id", None, T.StringType())],
    "polls": [("batch_id", None, T.StringType())],
    "positions": [("batch_id", None, T.StringType())],
    "new_entries": [("batch_id", None, T.StringType())],
    "ledger": [("batch_id", None, T.StringType()), ("step", lambda: F.col("step"), T.StringType())],
}


class Warehouse:
    """The stored tables under ``root`` (a shared, cluster-visible folder).

    ``history`` may name a folder of flat tables whose readings came before
    those stored here: they are read in place, never copied.
    """

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return session.path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns; partition columns are typed
        from the layout, never inferred. A missing table reads as empty."""
        if name == "readings" and self.history:
            before = flat.read(self.spark, self.history, name)
            return before.unionByName(self._stored(name)) if self.exists(name) else before
        return self._stored(name)

    def _stored(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        names = {f.name for f in schema.fields}
        extra = [T.StructField(n, t) for n, _, t in LAYOUT.get(name, []) if n not in names]
        full = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields] + extra)
        df = self.spark.read.schema(full).parquet(self.path(name))
        return df.select([f.name for f in schema.fields])

    def read_with_layout(self, name: str) -> DataFrame:
        """The table with its partition columns, for partition pruning."""
        stored = self._with_layout(name)
        if name == "readings" and self.history:
            before = flat.read(self.spark, self.history, name)
            return before.withColumn("reading_date", F.to_date("created_at")).unionByName(stored)
        return stored

    def _with_layout(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        names = {f.name for f in schema.fields}
        extra = [T.StructField(n, t) for n, _, t in LAYOUT.get(name, []) if n not in names]
        full = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields] + extra)
        return self.spark.read.schema(full).parquet(self.path(name)) if self.exists(name) else self.spark.createDataFrame([], full)

    def readings_on(self, days: list) -> DataFrame:
        """The readings of the given UTC dates; no other date is read."""
        stored = self._with_layout("readings").where(F.col("reading_date").isin(days)).drop("reading_date")
        if not self.history or not days:
            return stored
        day = F.to_date("created_at")
        bounds = F.lit(min(days)).cast("timestamp"), F.date_add(F.lit(max(days)), 1).cast("timestamp")
        before = flat.read(self.spark, self.history, "readings")
        return before.where((F.col("created_at") >= bounds[0]) & (F.col("created_at") < bounds[1]) & day.isin(days)).unionByName(stored)

    def _laid_out(self, name: str, df: DataFrame, batch_id: str | None) -> tuple[DataFrame, list[str]]:
        cols = [f.name for f in SCHEMAS[name].fields]
        out = df.select(*cols)
        parts = []
        for col, make, dtype in LAYOUT.get(name, []):
            if make is None:
                if batch_id is None:
                    raise ValueError(f"table {name} is written per batch; give a batch_id")
                expr = F.lit(str(batch_id))
            else:
                expr = make()
            if col not in cols:
                out = out.withColumn(col, expr.cast(dtype))
            parts.append(col)
        if parts and all(make for _, make, _ in LAYOUT[name]):
            # One file for each date or run that is written, not one from every task.
            out = out.repartition(*parts)
        return out, parts

    def overwrite(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        """Replace the whole table."""
        out, parts = self._laid_out(name, df, batch_id)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite exactly the partitions that ``df`` has rows for; all
        other partitions are untouched. Replaying the same rows is a no-op."""
        out, parts = self._laid_out(name, df, batch_id)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(name))
        )

    def append(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        out, parts = self._laid_out(name, df, batch_id)
        writer = out.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def clear_partitions(self, name: str, column: str, values: list) -> None:
        """Empty the given partitions of a table through Spark's static
        partition overwrite with no rows, which leaves no partition folder
        behind. The table is addressed through a temporary external catalog
        entry over the same folder; dropping that entry keeps the data."""
        if not values:
            return
        schema = SCHEMAS[name]
        layout = {n: t for n, _, t in LAYOUT.get(name, [])}
        entry = f"fieldline_{name}_{uuid.uuid4().hex[:8]}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in layout)
        parts = ", ".join(f"`{n}` {t.simpleString()}" for n, t in layout.items())
        self.spark.sql(
            f"CREATE TABLE {entry} ({cols}, {parts}) USING parquet PARTITIONED BY ({', '.join(layout)}) "
            f"LOCATION '{self.path(name)}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {entry} RECOVER PARTITIONS")
            empty = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name not in layout
            )
            for value in values:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {entry} PARTITION ({column} = '{value}') SELECT {empty} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {entry}")

    def import_tables(self, source_dir: str, names=("channels", "readings", "rollups", "quality", "run_log")) -> "Warehouse":
        """Load flat tables (one Parquet dataset per name) into this layout.
        The quality log keeps its history under the batch ``imported``."""
        for name in names:
            df = flat.read(self.spark, source_dir, name)
            self.overwrite(name, df, batch_id="imported")
        return self


def staged(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder, cut from its lineage, so
    that it can overwrite a table it was computed from."""
    session.shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
