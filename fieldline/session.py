"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: times are UTC, and adaptive execution may
# re-plan joins (broadcasting a side only once its measured size is small)
# and split skewed partitions at run time.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # The service returns up to 8000 entries of a channel; the latest N of one
    # are cut in each task before the shuffle up to that many.
    "spark.sql.optimizer.windowGroupLimitThreshold": "8000",
    # Whole texts go to Python workers; several batches of them are held at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4194304",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within it, a join broadcasts a side only once its size was measured.

    Spark otherwise goes by the size of files. Polls bring the same entries again
    and again, and such rows take a hundred times more memory than room in a file.
    """
    estimated, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key, None) for key in (estimated, measured)}
    if before[measured] is None:
        spark.conf.set(measured, spark.conf.get(estimated))
    spark.conf.set(estimated, "-1")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def measured_batches(spark: SparkSession, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handle`` for ``foreachBatch``, with broadcasts measured.

    A stream has a session of its own, while stored tables are read in ``spark``;
    a join goes by the settings of its left side.
    """

    def handle_measured(batch: DataFrame, epoch_id: int) -> None:
        with measured_broadcasts(spark), measured_broadcasts(batch.sparkSession):
            handle(batch, epoch_id)

    return handle_measured


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without one
    gets a fresh folder of its own; a cluster session without one is refused,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="fieldline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def completed_write(spark: SparkSession, folder: str) -> str | None:
    """A subfolder of ``folder`` that a Spark write finished, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min(f.getPath().getParent().toString() for f in found) if found else None
