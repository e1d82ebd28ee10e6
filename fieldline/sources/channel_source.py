"""Fetching channel metadata and feeds from the remote service.

``ChannelPollSource`` is a Spark Python data source (format
``channel_poll``). Its options describe the poll: the enabled targets
(channel id and entries requested), per-channel API keys, a transport and a
request budget. The targets are split into input partitions of a few
channels each, so requests are made on the executors in parallel; the
budget of requests per second is divided evenly across partitions. A failing
request never stops the others: it becomes a row with its status and error.

Every response is one row shaped like the landed documents (``kind``
``channel`` or ``feed``, status and raw body), ready for
``feeds.channel_info_scan`` and ``feeds.feed_scan``. API keys are used for
the requests only and never become columns.

As a stream, the source polls all targets once every ``pollSeconds``. Its offset
is the number of such intervals since 1970; polls missed while the stream was
down aren't made up for, as the service only gives its latest entries.

Transports:

- ``http``: ``GET {base}/channels/{id}.json`` for metadata and
  ``GET {base}/channels/{id}/feeds.json?results={n}`` for feeds;
- ``files``: recorded responses under ``{base}/channel_id={id}/kind={kind}/``,
  one text file each, as Spark's text writer lays them out.
"""

from __future__ import annotations

import json
import sys
import time
from datetime import datetime, timezone

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = (
    "channel_id bigint, kind string, results int, polled_at timestamp, "
    "http_status int, body string, error string"
)


def _http_get(url: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _file_get(base: str, channel_id: int, kind: str) -> tuple[int, str | None]:
    import glob
    import os

    folder = os.path.join(base, f"channel_id={channel_id}", f"kind={kind}")
    parts = sorted(p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith((".", "_")))
    if not parts:
        return 404, None
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    return 200, text.rstrip("\n")


class ChannelPollReader(DataSourceReader):
    def __init__(self, options: dict):
        self.targets = json.loads(options.get("targets", "[]"))
        self.keys = {str(k): v for k, v in json.loads(options.get("keys", "{}")).items()}
        self.transport = options.get("transport", "http")
        self.base = options.get("base", "").rstrip("/")
        self.lanes = max(1, int(options.get("parallelRequests", "4")))
        self.rate = float(options.get("requestsPerSecond", "1"))
        self.timeout = float(options.get("timeoutSeconds", "10"))

    def partitions(self):
        lanes = min(self.lanes, len(self.targets))
        return [InputPartition({"targets": self.targets[i::lanes], "lanes": lanes, "lane": i}) for i in range(lanes)]

    def _fetch(self, channel_id: int, kind: str, results: int) -> tuple[int | None, str | None, str | None]:
        try:
            if self.transport == "files":
                status, body = _file_get(self.base, channel_id, kind)
            elif self.transport == "http":
                from urllib.parse import urlencode

                query = {"api_key": self.keys[str(channel_id)]} if str(channel_id) in self.keys else {}
                if kind == "feed":
                    query["results"] = results
                    url = f"{self.base}/channels/{channel_id}/feeds.json"
                else:
                    url = f"{self.base}/channels/{channel_id}.json"
                if query:
                    url += "?" + urlencode(query)
                status, body = _http_get(url, self.timeout)
            else:
                raise ValueError(f"unknown transport {self.transport!r}")
            return status, body, None if status == 200 else f"http {status}"
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"

    def read(self, partition):
        spec = partition.value
        # The lanes run side by side and share the request budget: each takes
        # its turn, starting one after the other. On fewer cores than lanes
        # the rate is lower, never higher.
        interval = spec["lanes"] / self.rate if self.rate > 0 else 0.0
        last = time.monotonic() - interval + (spec["lane"] / self.rate if self.rate > 0 else 0.0)
        for target in spec["targets"]:
            channel_id = int(target["channel_id"])
            results = int(target.get("results") or 100)
            for kind in ("channel", "feed"):
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                polled = datetime.now(timezone.utc)
                status, body, error = self._fetch(channel_id, kind, results)
                yield (channel_id, kind, results if kind == "feed" else None, polled, status, body, error)


class ChannelPollStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.reader = ChannelPollReader(options)
        self.every = float(options.get("pollSeconds", "900"))

    def initialOffset(self):
        return {"poll": int(time.time() / self.every) - 1}

    def latestOffset(self):
        return {"poll": int(time.time() / self.every)}

    def partitions(self, start, end):
        return self.reader.partitions() if end["poll"] > start["poll"] else []

    def read(self, partition):
        return self.reader.read(partition)


class ChannelPollSource(DataSource):
    """Spark data source ``channel_poll``: one row per request."""

    @classmethod
    def name(cls):
        return "channel_poll"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ChannelPollReader(self.options)

    def streamReader(self, schema):
        return ChannelPollStreamReader(self.options)


def poll(
    spark: SparkSession,
    poll_targets: DataFrame,
    transport: str,
    base: str,
    keys: dict | None = None,
    requests_per_second: float = 1.0,
    parallel_requests: int = 4,
    every_seconds: float | None = None,
) -> DataFrame:
    """Poll every enabled target once, or as a stream ``every_seconds``. The target list is configuration (one
    small row per configured channel) and is passed to the source as an
    option; the requests themselves run on the executors."""
    # The source's code travels with the job, so executors need no copy of
    # this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ChannelPollSource)
    targets = [
        {"channel_id": int(r["channel_id"]), "results": int(r["results"])}
        for r in poll_targets.filter(F.col("enabled")).select("channel_id", "results").distinct().orderBy("channel_id").collect()
    ]
    reader = spark.read if every_seconds is None else spark.readStream.option("pollSeconds", str(every_seconds))
    return (
        reader.format("channel_poll")
        .option("targets", json.dumps(targets))
        .option("keys", json.dumps(keys or {}))
        .option("transport", transport)
        .option("base", base)
        .option("requestsPerSecond", str(requests_per_second))
        .option("parallelRequests", str(parallel_requests))
        .load()
    )


def feed_documents(polled: DataFrame) -> DataFrame:
    """Polled feed responses as feed documents, with an id made of channel and time."""
    return polled.where("kind = 'feed'").select(F.xxhash64("channel_id", "polled_at").alias("doc_id"), "channel_id", "kind", "polled_at", "http_status", "body")
