"""Ready-to-run jobs: each takes a session and the folder holding the
tables, applies the settings the library needs, and returns the result
DataFrame of one report or operation with its documented defaults.

The defaults evaluate the tables at the instant their stored state was
closed (``AS_OF``), so results do not drift with the wall clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline import session
from fieldline.functions import instants
from fieldline.operators import analytics, comparisons, forecast, ingest, operations, polling, reports, rollups, series, states
from fieldline.plans import ingest_run as ingest_plan
from fieldline.plans import ledger, storage
from fieldline.plans.warehouse import Warehouse
from fieldline.plans.warehouse import staged as warehouse_staged
from fieldline.sources import feeds
from fieldline.sources.tables import Tables

# Instant the stored tables describe: the end of the landed poll window.
AS_OF = "2027-01-01 00:00:00"
# The busiest channel of the fleet, the usual subject of single-channel reports.
FOCUS_CHANNEL = 4711


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, tables_dir)


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of fields 1-4 per channel over the week before AS_OF."""
    return rollups.recent_rollup(_tables(spark, tables_dir).readings, "HOURLY", AS_OF)


def rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of fields 1-4 per channel over the week before AS_OF."""
    return rollups.recent_rollup(_tables(spark, tables_dir).readings, "DAILY", AS_OF)


def rollup_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-based weekly statistics of fields 1-4 per channel."""
    return rollups.recent_rollup(_tables(spark, tables_dir).readings, "WEEKLY", AS_OF)


def rollup_anchored(
    spark: SparkSession,
    tables_dir: str,
    grain: str = "hourly",
    start: str = "2026-12-24 00:30:00",
    end: str = "2026-12-31 02:00:00",
) -> DataFrame:
    """Statistics on a grid anchored exactly at an unaligned ``start``."""
    return rollups.rollup(_tables(spark, tables_dir).readings, grain, start, end)


# ---------------------------------------------------------------------------
# Rollups stored and computed from raw readings
# ---------------------------------------------------------------------------


def rollup_range(spark: SparkSession, tables_dir: str, since: str = "2026-12-01 00:00:00") -> DataFrame:
    """Stored daily field-1 statistics since a date, newest first."""
    return rollups.stored_range(_tables(spark, tables_dir).rollups, since)


def rollup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored period and last refresh per channel and grain."""
    return rollups.status(_tables(spark, tables_dir).rollups)


def daily_stats(spark: SparkSession, tables_dir: str, field_no: int = 1, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Per channel and day, statistics of one field straight from readings."""
    return rollups.daily_field_stats(_tables(spark, tables_dir).readings, field_no, since)


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def detect_anomalies(
    spark: SparkSession, tables_dir: str, field_no: int = 1, k: float = 3.0, lookback_days: int = 30, as_of: str = AS_OF
) -> DataFrame:
    """Readings over k standard deviations from their channel's lookback mean."""
    return analytics.detect_anomalies(_tables(spark, tables_dir).readings, field_no, k, lookback_days, as_of)


def data_quality(spark: SparkSession, tables_dir: str, check_date: str = "2026-12-31 00:00:00") -> DataFrame:
    """The daily quality check of every channel."""
    t = _tables(spark, tables_dir)
    return analytics.data_quality(t.channels, t.readings, check_date)


def quality_history(
    spark: SparkSession, tables_dir: str, first_day: str = "2026-12-25", last_day: str = "2026-12-31"
) -> DataFrame:
    """Quality checks of every channel for each day of a range."""
    t = _tables(spark, tables_dir)
    return analytics.quality_history(t.channels, t.readings, first_day, last_day)


def quality_with_anomalies(spark: SparkSession, tables_dir: str, check_date: str = "2026-12-31 00:00:00") -> DataFrame:
    """The daily quality score with its anomaly term fed by field-1 anomalies."""
    t = _tables(spark, tables_dir)
    found = analytics.detect_anomalies(t.readings, 1, 3.0, 30, AS_OF)
    return analytics.quality_with_anomalies(t.channels, t.readings, check_date, found)


def trend_analysis(spark: SparkSession, tables_dir: str, field_no: int = 1, days: int = 30, as_of: str = AS_OF) -> DataFrame:
    """Daily field statistics with change, 7-day moving average and label."""
    return analytics.trend_analysis(_tables(spark, tables_dir).readings, field_no, days, as_of)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spacing of consecutive readings per channel."""
    return analytics.reading_gaps(_tables(spark, tables_dir).readings)


def band_join(
    spark: SparkSession, tables_dir: str, left_channel: int = FOCUS_CHANNEL, right_channel: int | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Readings of two channels within five minutes of each other."""
    readings = _tables(spark, tables_dir).readings
    if right_channel is None:
        since = instants.from_micros(instants.micros(as_of) - 7 * instants.DAY_US)
        top = analytics.busiest_channels(readings, since, exclude=[left_channel], limit=1).first()
        if top is None:
            return analytics.band_join(readings.limit(0), left_channel, -1, as_of)
        right_channel = int(top["channel_id"])
    return analytics.band_join(readings, left_channel, right_channel, as_of)


def field_stats(spark: SparkSession, tables_dir: str, field_no: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Seven-day statistics of one field per named channel."""
    t = _tables(spark, tables_dir)
    return analytics.field_stats(t.readings, t.channels, field_no, as_of)


def daily_activity(spark: SparkSession, tables_dir: str, field_no: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Readings and distinct field values per channel and day, last 30 days."""
    return analytics.daily_activity(_tables(spark, tables_dir).readings, field_no, as_of)


def hour_profile(spark: SparkSession, tables_dir: str, field_no: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Readings and mean value by hour of day, last 7 days."""
    return analytics.hour_profile(_tables(spark, tables_dir).readings, field_no, as_of)


def weekday_hour_profile(spark: SparkSession, tables_dir: str, field_no: int = 1, as_of: str = AS_OF) -> DataFrame:
    """Mean, peak and count by weekday and hour, last 30 days."""
    return analytics.weekday_hour_profile(_tables(spark, tables_dir).readings, field_no, as_of)


def reading_range(
    spark: SparkSession,
    tables_dir: str,
    channel_id: int = FOCUS_CHANNEL,
    start: str = "2026-12-24 00:00:00",
    end: str = AS_OF,
) -> DataFrame:
    """Readings of one channel in a time range, newest first."""
    return analytics.reading_range(_tables(spark, tables_dir).readings, channel_id, start, end)


def last_n_readings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The latest N stored entries of every channel by entry id."""
    return analytics.last_n_readings(_tables(spark, tables_dir).readings, n)


def field_feed(spark: SparkSession, tables_dir: str, field_no: int = 1, n: int = 100) -> DataFrame:
    """The latest N entries of one field per channel."""
    return analytics.field_feed(_tables(spark, tables_dir).readings, field_no, n)


def last_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent stored entry of each channel by entry id."""
    return analytics.last_entry(_tables(spark, tables_dir).readings)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def latest_readings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Newest reading(s) of every active channel with minutes since."""
    t = _tables(spark, tables_dir)
    return reports.latest_readings(t.channels, t.readings, as_of)


def latest_dashboard(spark: SparkSession, tables_dir: str, ids: list | None = None, as_of: str = AS_OF) -> DataFrame:
    """Dashboard tiles for a short list of channels (default: the three
    active channels with the most readings)."""
    t = _tables(spark, tables_dir)
    chosen = reports.top_channels_by_readings(t.channels, t.readings, 3) if ids is None else ids
    return reports.latest_dashboard(t.channels, t.readings, chosen, as_of)


def daily_rollups_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily statistics of fields 1-2 of active channels, named."""
    t = _tables(spark, tables_dir)
    return reports.daily_rollups_named(t.rollups, t.channels)


def channel_health(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Five-way health status of every active channel."""
    t = _tables(spark, tables_dir)
    return reports.channel_health(t.channels, t.readings, t.quality, as_of)


def health_dashboard(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Health rows ranked from HEALTHY to STALE."""
    return reports.health_dashboard(channel_health(spark, tables_dir, as_of))


def weekly_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stored weekly field-1 statistics of the last month, with names."""
    t = _tables(spark, tables_dir)
    return reports.weekly_report(t.rollups, t.channels, as_of)


def field_completeness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Seven-day completeness of fields 1-2 per active channel."""
    t = _tables(spark, tables_dir)
    return reports.field_completeness(t.channels, t.readings, as_of)


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count, span and days with data per channel."""
    t = _tables(spark, tables_dir)
    return reports.channel_summary(t.channels, t.readings)


def cross_channel_pivot(spark: SparkSession, tables_dir: str, ids: list | None = None) -> DataFrame:
    """Daily field-1 averages of five channels side by side (default: the
    focus channel and the four active channels with most daily rollups)."""
    t = _tables(spark, tables_dir)
    if ids is None:
        counts = (
            t.rollups.filter(F.col("aggregation_type") == "DAILY")
            .join(reports.active(t.channels).select("channel_id"), "channel_id", "left_semi")
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        ids = reports.ranked_channels(counts, FOCUS_CHANNEL, 5)
    return reports.cross_channel_pivot(t.rollups, t.channels, ids)


def hourly_pivot(spark: SparkSession, tables_dir: str, ids: list | None = None, as_of: str = AS_OF) -> DataFrame:
    """Hourly field-1 averages of three channels side by side, last day."""
    t = _tables(spark, tables_dir)
    if ids is None:
        since = instants.ts_lit(instants.from_micros(instants.micros(as_of) - instants.DAY_US))
        counts = (
            t.rollups.filter((F.col("aggregation_type") == "HOURLY") & (F.col("period_start") >= since))
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        ids = reports.ranked_channels(counts, FOCUS_CHANNEL, 3)
    return reports.hourly_pivot(t.rollups, ids, as_of)


def fleet_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One overview row per channel: summary, health and completeness."""
    t = _tables(spark, tables_dir)
    return reports.fleet_report(
        reports.channel_summary(t.channels, t.readings),
        reports.channel_health(t.channels, t.readings, t.quality, as_of),
        reports.field_completeness(t.channels, t.readings, as_of),
    )


def recent_quality(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Quality rows of the last seven days, newest first."""
    return reports.recent_quality(_tables(spark, tables_dir).quality, as_of)


# ---------------------------------------------------------------------------
# Operations
# ---------------------------------------------------------------------------


def import_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Readings imported in the last 24 hours by import date."""
    return operations.import_counts(_tables(spark, tables_dir).readings, as_of)


# The next reports need a row or two of each channel. Given a lasting ``store``
# that ``channel_state`` keeps up to date, they read its states, not the readings.


def _newest(spark: SparkSession, tables_dir: str, store: Warehouse | None, from_states: Callable[[DataFrame], DataFrame]) -> DataFrame:
    if store is None:
        return _tables(spark, tables_dir).readings
    session.prepare(spark)
    return from_states(store.read("channel_states")) if store.exists("channel_states") else store.read("readings")


def reading_counts(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Stored readings per channel."""
    if store and store.exists("channel_states"):
        return states.reading_counts(store.read("channel_states"))
    return operations.reading_counts(store.read("readings") if store else _tables(spark, tables_dir).readings)


def inactive_channels(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, store: Warehouse | None = None) -> DataFrame:
    """Channels whose newest reading is over a day old."""
    return operations.inactive_channels(_newest(spark, tables_dir, store, states.newest_readings), as_of)


def channel_activity(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, store: Warehouse | None = None) -> DataFrame:
    """Age of the last entry, labelled fields and an activity status per channel."""
    channels = _tables(spark, tables_dir).channels
    return operations.channel_activity(channels, _newest(spark, tables_dir, store, states.last_entries), as_of)


def top_active_channels(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, store: Warehouse | None = None) -> DataFrame:
    """The ten most recently updated active channels."""
    return operations.top_active_channels(channel_activity(spark, tables_dir, as_of, store))


def import_freshness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Newest import time, its age and a status."""
    return operations.import_freshness(_tables(spark, tables_dir).readings, as_of)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled run: channels processed and failed, inserts, errors."""
    return operations.run_summary(_tables(spark, tables_dir).run_log)


def polling_efficiency(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per channel polling efficiency and data freshness."""
    t = _tables(spark, tables_dir)
    return operations.polling_efficiency(t.run_log, t.readings, as_of)


def alert_rules(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31 12:00:00") -> DataFrame:
    """Operational alerts firing at ``as_of``."""
    t = _tables(spark, tables_dir)
    return operations.alert_rules(t.run_log, t.quality, as_of)


# ---------------------------------------------------------------------------
# Landed documents
# ---------------------------------------------------------------------------


def _known_channels(t: Tables) -> DataFrame:
    merged, _ = ingest.upsert_channels(t.channels, feeds.channel_info_scan(t.channel_docs))
    return merged.select("channel_id")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry occurrence of the landed feed documents."""
    return feeds.feed_scan(_tables(spark, tables_dir).feed_docs)


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entry occurrences of the landed feed documents."""
    return ingest.parse_readings(feeds.feed_scan(_tables(spark, tables_dir).feed_docs))


def reject_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the landed feeds that cannot be stored, with reasons."""
    t = _tables(spark, tables_dir)
    return ingest.reject_readings(feeds.feed_scan(t.feed_docs), _known_channels(t))


def _scanned(t: Tables) -> DataFrame:
    """The landed feed entries, decoded once and kept in the checkpoint
    folder, for jobs that read them more than once."""
    return warehouse_staged(feeds.feed_scan(t.feed_docs))


def append_readings(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Append the new readings of the landed feeds to the readings table,
    first write wins, and return them; their count is what was inserted."""
    t = _tables(spark, tables_dir)
    store = store or _warehouse(spark, tables_dir, [])
    new = warehouse_staged(ingest.append_readings(_scanned(t), _known_channels(t), store.read("readings")))
    store.append("readings", new)
    return new


def channel_info_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed channel-metadata documents."""
    return feeds.channel_info_scan(_tables(spark, tables_dir).channel_docs)


def upsert_channels(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """The channels table after merging the landed metadata documents into
    it. Refused documents are listed in ``rejected_channels`` with a reason."""
    t = _tables(spark, tables_dir)
    store = store or _warehouse(spark, tables_dir, ["channels"])
    merged, rejected = ingest.upsert_channels(store.read("channels"), feeds.channel_info_scan(t.channel_docs))
    store.overwrite("channels", warehouse_staged(merged))
    store.replace_partitions("rejected_channels", rejected, batch_id="landed")
    return store.read("channels")


def document_quarantine(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """The stored quarantine after adding every landed document that cannot be used."""
    t = _tables(spark, tables_dir)
    return storage.quarantine_documents(store or _warehouse(spark, tables_dir, []), feeds.unusable_documents(t.feed_docs, t.channel_docs))


def polling_plan(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How often and for how many entries each enabled target should be polled."""
    t = _tables(spark, tables_dir)
    return polling.polling_plan(t.poll_targets, t.readings, as_of)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of entries lost between polls, after storing the landed feeds."""
    t = _tables(spark, tables_dir)
    known, scanned = _known_channels(t), _scanned(t)
    stored = t.readings.unionByName(warehouse_staged(ingest.append_readings(scanned, known, t.readings)))
    return polling.refetch_plan(stored, feeds.channel_info_scan(t.channel_docs), ingest.reject_readings(scanned, known))


def changed_channels(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Channels whose reported last entry id differs from the stored one."""
    reported = feeds.channel_info_scan(_tables(spark, tables_dir).channel_docs)
    return ingest.changed_channels(reported, _newest(spark, tables_dir, store, states.last_entries))


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: occurrences, distinct, stored, new and conflicting entries."""
    t = _tables(spark, tables_dir)
    return ingest.feed_overlap(_scanned(t), _known_channels(t), t.readings)


# ---------------------------------------------------------------------------
# Jobs that write: each works on a fresh warehouse in the shared folder and
# returns what the operation produced. Tables it rewrites are loaded from the
# given ones; readings are copied only where old ones are moved.
# ---------------------------------------------------------------------------


def _warehouse(spark: SparkSession, tables_dir: str, names) -> Warehouse:
    session.prepare(spark)
    history = None if "readings" in names else tables_dir
    store = Warehouse(spark, session.fresh_dir(spark, "warehouse"), history)
    return store.import_tables(tables_dir, names)


def append_quality(
    spark: SparkSession,
    tables_dir: str,
    check_date: str = "2026-12-31 00:00:00",
    run: str = "first",
    store: Warehouse | None = None,
) -> DataFrame:
    """The quality log after appending the day's checks. A second check of a
    day is a ``run`` of its own; repeating a run appends nothing. Without a
    lasting ``store`` the log starts from the given tables."""
    store = store or _warehouse(spark, tables_dir, ["quality"])
    t = _tables(spark, tables_dir)
    checks = analytics.data_quality(t.channels, t.readings, check_date)
    batch = f"quality-{instants.to_datetime(check_date).strftime('%Y%m%dT%H%M%S')}-{run}"
    return storage.append_quality(store, checks, batch)


def merge_rollups(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The rollups table after merging the recent hourly and daily rollups."""
    store = _warehouse(spark, tables_dir, ["rollups"])
    readings = store.read("readings")
    grids = rollups.recent_grids(as_of)
    return storage.merge_into_rollups(store, rollups.rollup_on(readings, grids), grids)


def backfill_rollups(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The rollups table after rebuilding all calendar rollups of the history."""
    store = _warehouse(spark, tables_dir, ["rollups"])
    return storage.backfill_rollups(store, as_of)


def late_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily rollups of exactly the periods the landed entries
    touch, recomputed with the new readings and merged into the table."""
    t = _tables(spark, tables_dir)
    store = _warehouse(spark, tables_dir, ["rollups"])
    known = _known_channels(t)
    scanned = _scanned(t)
    readings = store.read("readings")
    new_rows = ingest.append_readings(scanned, known, readings)
    touched = ingest.valid_entries(scanned, known).select("channel_id", "created_at")
    fresh = warehouse_staged(rollups.touched_rollups(readings.unionByName(new_rows), touched))
    storage.merge_touched_rollups(store, fresh)
    return fresh


def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored partitioned by date and scanned back unchanged."""
    readings = _tables(spark, tables_dir).readings
    path = session.fresh_dir(spark, "readings-roundtrip")
    storage.write_readings(readings, path)
    return storage.read_readings(spark, path)


def archive_readings(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, retention_days: int | None = None
) -> DataFrame:
    """Every reading once, flagged when moved to the archive. Retention is
    one calendar year unless ``retention_days`` is given (e.g. 90)."""
    store = _warehouse(spark, tables_dir, ["readings"])
    if retention_days is None:
        cutoff = instants.minus_months(as_of, 12)
    else:
        cutoff = instants.from_micros(instants.micros(as_of) - retention_days * instants.DAY_US)
    return storage.archive_readings(store, cutoff, batch_id="archive")


def ingest_run(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """Process the landed poll window end to end; returns one row per run
    and channel polled for a feed. Without a lasting ``store`` the stored
    state starts from the given tables."""
    t = _tables(spark, tables_dir)
    store = store or _warehouse(spark, tables_dir, ["channels", "rollups", "quality", "run_log"])
    return ingest_plan.run_ingest(store, t.poll_targets, t.channel_docs, t.feed_docs)


def resumable_ingest(spark: SparkSession, tables_dir: str, store: Warehouse | None = None) -> DataFrame:
    """The ledger of the landed window's ingest: what each step did for each run.

    Started again on the same store after a break, it first finishes what was
    begun and then takes the runs that aren't finished, none of them twice.
    """
    t = _tables(spark, tables_dir)
    store = store or _warehouse(spark, tables_dir, ["channels", "rollups", "quality", "run_log"])
    ingest_plan.resume(store)
    finished = ledger.finished_runs(store)
    left = [docs.join(finished, "run_id", "left_anti") for docs in (t.channel_docs, t.feed_docs)]
    ingest_plan.run_ingest(store, t.poll_targets, *left)
    return store.read("ledger").where("position > 0").select("run_id", "step", "position", "row_count")


def _landed_readings(spark: SparkSession, tables_dir: str, store: Warehouse) -> DataFrame:
    """The readings that the landed window adds to those stored."""
    t = _tables(spark, tables_dir)
    return warehouse_staged(ingest.append_readings(_scanned(t), _known_channels(t), store.read("readings")))


def mergeable_statistics(spark: SparkSession, tables_dir: str, store: Warehouse | None = None, batch_id: str = "landed") -> DataFrame:
    """Monthly statistics of every field, from hourly states that the landed readings were added to."""
    store = store or _warehouse(spark, tables_dir, [])
    return states.monthly_statistics(storage.add_states(store, "hourly_states", states.hourly_states, _landed_readings(spark, tables_dir, store), batch_id))


def channel_state(spark: SparkSession, tables_dir: str, store: Warehouse | None = None, batch_id: str = "landed") -> DataFrame:
    """Each channel's count, time span and last entry, brought up to date by the landed readings."""
    store = store or _warehouse(spark, tables_dir, [])
    return states.combined_channels(storage.add_states(store, "channel_states", states.channel_states, _landed_readings(spark, tables_dir, store), batch_id))


def sql_surface(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Registers the SQL views and table functions, then runs one query
    through them: field-1 anomalies of the 30 days before ``as_of`` joined
    to the health view, as an analyst would from SQL."""
    from fieldline.plans import sql_surface as surface

    surface.register(spark, tables_dir, as_of)
    return spark.sql(
        """
        SELECT a.*, h.health_status
        FROM detect_anomalies(1, 3.0, 30, CAST(:as_of AS TIMESTAMP)) a
        LEFT JOIN channel_health h ON h.channel_id = a.channel_id
        """,
        args={"as_of": instants.to_datetime(as_of).isoformat(sep=" ")},
    )


def rollup_periods(
    spark: SparkSession,
    tables_dir: str,
    grain: str = "hourly",
    start: str = "2026-12-24 00:30:00",
    end: str = "2026-12-31 02:00:00",
) -> DataFrame:
    """Anchored period statistics through the SQL table function of that name."""
    from fieldline.plans import sql_surface as surface

    surface.register(spark, tables_dir, AS_OF)
    return spark.sql(
        "SELECT * FROM rollup_periods(:grain, CAST(:start AS TIMESTAMP), CAST(:end AS TIMESTAMP))",
        args={"grain": grain, "start": start, "end": end},
    )


def sql_procedures(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, store: Warehouse | None = None) -> DataFrame:
    """The stored rollups after two calls of the aggregation procedure from SQL
    text: one channel's weeks since November, then the recent hours of all. The
    day's quality check is called the same way and added to the log."""
    from fieldline.plans import sql_procedures as procedures

    store = store or _warehouse(spark, tables_dir, ["rollups", "quality"])
    procedures.install(spark, tables_dir, store, as_of)
    call = "EXECUTE IMMEDIATE process_sensor_readings USING"
    spark.sql(f"{call} {FOCUS_CHANNEL} AS channel_id, 'weekly' AS grain, TIMESTAMP '2026-11-02 00:00:00' AS start_at, NULL AS end_at")
    spark.sql(f"{call} NULL AS channel_id, 'Hourly' AS grain, NULL AS start_at, NULL AS end_at")
    spark.sql("EXECUTE IMMEDIATE check_data_quality USING TIMESTAMP '2026-12-31 00:00:00' AS check_date, 'first' AS run")
    return store.read("rollups")


def service_levels(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Freshness and successful polls of each enabled target on the last seven days."""
    t = _tables(spark, tables_dir)
    return operations.service_levels(t.poll_targets, t.readings, t.run_log, as_of)


def hourly_series(
    spark: SparkSession, tables_dir: str, field_no: int = 1, start: str = "2025-10-01 00:00:00", end: str = AS_OF, max_gap_hours: int = 6
) -> DataFrame:
    """An even hourly series of one field per channel, short gaps interpolated."""
    return series.hourly_series(_tables(spark, tables_dir).readings, field_no, start, end, max_gap_hours)


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each field of each channel kept its level."""
    return series.level_shifts(_tables(spark, tables_dir).readings)


def channel_report(spark: SparkSession, tables_dir: str, ids: list[int] | None = None, as_of: str = AS_OF) -> DataFrame:
    """Every labelled field of all channels, or of those in ``ids``, over 30 days."""
    t = _tables(spark, tables_dir)
    return comparisons.channel_report(t.channels, t.readings, as_of, ids)


def lagged_correlation(
    spark: SparkSession, tables_dir: str, reference: int = FOCUS_CHANNEL, field_no: int = 1, as_of: str = AS_OF
) -> DataFrame:
    """How closely each channel follows the reference channel, 0 to 24 hours later."""
    return comparisons.lagged_correlation(_tables(spark, tables_dir).readings, reference, field_no, as_of)


def hourly_forecast(spark: SparkSession, tables_dir: str, field_no: int = 1, as_of: str = "2026-12-30 00:00:00") -> DataFrame:
    """Each channel's level in every hour of the day from ``as_of``, forecast and observed."""
    return forecast.hourly_forecast(_tables(spark, tables_dir).readings, field_no, as_of)


def rollup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rollup rows whose reading count no longer matches the readings."""
    t = _tables(spark, tables_dir)
    return rollups.drift(t.rollups, t.readings)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the landed window sends to quarantine, per source and reason."""
    t = _tables(spark, tables_dir)
    info = feeds.channel_info_scan(t.channel_docs)
    merged, rejected_channels = ingest.upsert_channels(t.channels, info)
    scanned = _scanned(t)
    return ingest.quarantine_summary(
        feeds.feed_quarantine(t.feed_docs),
        ingest.reject_readings(scanned, merged.select("channel_id")),
        rejected_channels,
    )
