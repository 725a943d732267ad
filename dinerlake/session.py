"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Conf key that pins the reporting clock for every report that asks for ``as_of``.
AS_OF_CONF = "spark.dinerlake.asOf"

# The reporting clock used when neither the caller nor the session names one: the
# close of the last business day covered by the snapshots this library ships jobs for.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 31, 23, 59, 59)


def build_session(master: str | None = None, app_name: str = "dinerlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (all timestamps are zone-less wall-clock times), ANSI
    mode, adaptive execution with partition coalescing and skew-join splitting,
    and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def resolve_as_of(spark: SparkSession, as_of: _dt.datetime | str | None) -> _dt.datetime:
    """The reporting clock: the argument, else the session's ``spark.dinerlake.asOf``,
    else ``DEFAULT_AS_OF``."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.combine(as_of, _dt.time())
    return as_of


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there, so a lost executor costs a re-read,
    not a recomputation of every earlier round. On a cluster the setting is
    required: a machine-local folder would not survive the loss of a node. A
    single-machine session (``local`` master) without the setting gets a fresh
    folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        import tempfile

        path = tempfile.mkdtemp(prefix="dinerlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder of tables beside the checkpoints, different at every call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and continue from the stored copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
