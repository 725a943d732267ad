"""Live order views from the stream of order commands.

One Structured Streaming query reads the command log (a folder that new files
land in) and applies each micro-batch to the orders it concerns. They are kept in
hash buckets, and so is an index of which order sits at a table and holds a line. A
batch reads and rewrites only the buckets it touches; its manifest names the
current version of every bucket. What it publishes goes into folders named by its batch id:

* ``outcome``   -- what became of every command, with the order's document right after it,
  and all orders that changed, as they are now and were before
* ``days``      -- what the changes add to and take from the counts of each creation day
* ``received``  -- the commands themselves

Commands belong where their ``seq`` says, whenever they arrive. When a batch brings one from
before commands that were decided already, everything that hangs together with it through tables,
orders and lines is decided again from its first command on, and outcomes that
differ from what was published are published anew as corrections.

Writing by batch id makes a retried batch overwrite its own output, so a
restart from the checkpoint neither loses nor repeats rows. The state needs no
watermark: no order status is final, so nothing can be evicted.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dinerlake import schemas
from dinerlake.functions.windows import since_midnight
from dinerlake.operators import live
from dinerlake.operators.documents import nested_lines, with_fallback_names
from dinerlake.operators.history import order_versions
from dinerlake.operators.replay import ReplayResult, ReplayState, replay_order_commands
from dinerlake.operators.shaping import BROADCAST_ROW_LIMIT, broadcast_if_small
from dinerlake.session import checkpoint_dir, cut_lineage

BOARD_DAYS = 180
BOARD_REFRESH = "5 seconds"
# Batches of up to so many commands are applied in one task; longer ones are replayed with joins.
FEW_COMMANDS = 2_000
BUCKETS = 64


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are; a single local file
    becomes a one-file glob (the file source only watches folders and globs)."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_command_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_COMMANDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def write(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what an earlier attempt of the same batch left."""
    df.write.mode("overwrite").parquet(path)


@dataclass
class Buckets:
    """Tables in hash buckets under ``folder``, each bucket in the version of the last batch that changed it."""

    spark: SparkSession
    folder: str
    schemas: dict[str, StructType | str]
    versions: dict[tuple[str, int], int] = field(default_factory=dict)

    @staticmethod
    def of(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        paths = [f"{self.folder}/{name}/{batch}/bucket={bucket}" for (table, bucket), batch in sorted(self.versions.items())
                 if table == name and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Rows whose first column is among the distinct ``keys``, of which there are few: only their buckets are read."""
        column = keys.columns[0]
        found = {r.bucket: r.n for r in keys.groupBy(self.of(F.col(column)).alias("bucket")).agg(F.count(F.lit(1)).alias("n")).collect()}
        return self.read(name, list(found)).join(F.broadcast(keys) if sum(found.values()) <= BROADCAST_ROW_LIMIT else keys, column, "left_semi")

    def replace(self, name: str, rows: DataFrame, batch_id: int, replaced: DataFrame | None = None, few: bool = False) -> None:
        """Put ``rows`` in place of those with the same first column; with ``replaced``, only in place of those among its keys.

        A few rows are written by one task, which saves a shuffle.
        """
        key = rows.columns[0]
        buckets = [r[0] for r in rows.select(self.of(F.col(key))).distinct().collect()]
        if not buckets:
            return
        old = self.read(name, buckets).join(rows.select(key) if replaced is None else replaced, key, "left_anti")
        if replaced is not None:
            old = old.join(rows, rows.columns, "left_anti")
        changed = old.unionByName(rows).withColumn("bucket", self.of(F.col(key)))
        (changed.coalesce(1) if few else changed.repartition("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/{name}/{batch_id}")
        self.versions |= {(name, bucket): batch_id for bucket in buckets}


def _nodes() -> Column:
    """What a command hangs together with others through: its table, its order and its lines."""
    op, items = F.col("op"), F.when(F.col("op").isin("create", "add_items"), F.col("items"))
    name = lambda kind, key: F.concat(F.lit(kind), key.cast("string"))
    own = F.array(F.when(op == "create", name("table ", F.col("table_number"))), F.when(op != "cancel_item", name("order ", F.col("order_id"))),
                  F.when(op == "cancel_item", name("line ", F.col("item_id"))))
    lines = F.coalesce(F.transform(items, lambda i: name("line ", i["id"])), F.array().cast("array<string>"))
    return F.array_compact(F.concat(own, lines))


def connected_commands(received: DataFrame, late: DataFrame) -> DataFrame:
    """All commands of ``received`` whose outcome can hang on one of ``late``."""
    links = received.select("seq", F.explode(_nodes()).alias("node"))
    nodes, known = late.select(F.explode(_nodes()).alias("node")).distinct(), -1
    while True:
        seqs = links.join(nodes, "node").select("seq").unionByName(late.select("seq")).distinct()
        nodes = cut_lineage(links.join(seqs, "seq").select("node").distinct())
        found = nodes.count()
        if found == known:
            return received.join(seqs, "seq", "left_semi")
        known = found


def _replayed(result: ReplayResult, ids: DataFrame, before: DataFrame) -> DataFrame:
    """``live.OUTCOME`` rows of a replay that gives all there is to know about the orders ``ids``."""
    versions = order_versions(result).select("seq", "type", F.col("order_id").alias("changed_id"), "document")
    changes = result.decisions.join(versions, "seq", "left").select(F.struct(
        "seq", "op", "order_id", "table_number", "error", "type", "changed_id", "document").cast(live.CHANGE).alias("change"))
    nest = lambda df, schema, name: df.groupBy("order_id").agg(F.collect_list(F.struct(*[f.name for f in schema.fields])).alias(name))
    rows = (ids.join(result.created_ids.distinct().withColumn("created", F.lit(True)), "order_id", "left")
            .join(result.orders.select(F.col("id").alias("order_id"), F.struct(*schemas.ORDER_COLUMNS).alias("order")), "order_id", "left")
            .join(nest(result.items, schemas.ORDER_ITEMS, "lines"), "order_id", "left")
            .join(nest(result.cancellations, schemas.CANCELLATIONS, "cancellations"), "order_id", "left")
            .join(before.select("order_id", F.col("order").alias("_before")), "order_id", "left"))
    full = lambda name, schema: F.coalesce(name, F.array().cast(schemas.T.ArrayType(schema))).alias(name)
    kept = rows.select(F.struct("order_id", F.coalesce("created", F.lit(False)).alias("created"), "order", full("lines", schemas.ORDER_ITEMS), full(
        "cancellations", schemas.CANCELLATIONS)).cast(live.KEPT_ORDER).alias("kept"), F.col("_before").cast(schemas.ORDERS).alias("before"))
    return changes.unionByName(kept, allowMissingColumns=True)


def _as_tables(kept: DataFrame) -> ReplayState:
    return ReplayState(kept.where("order is not null").select("order.*"), kept.select(F.inline("lines")), kept.select(F.inline("cancellations")),
                       kept.where("created").select("order_id"))


@dataclass
class OrderStream:
    """foreachBatch handler that keeps the orders and publishes what became of every command."""

    spark: SparkSession
    out_root: str
    few: int = FEW_COMMANDS
    state: Buckets | None = None
    last_batch: int = -1
    last_seq: int | None = None

    def _resume(self, batch_id: int) -> None:
        """Take up the state that the batch before left, from its manifest unless this very handler wrote it."""
        if self.state and self.last_batch == batch_id - 1:
            return
        self.state = Buckets(self.spark, f"{self.out_root}/state", {
            "orders": live.KEPT_ORDER, "places": "key string, order_id long"})
        self.last_seq = None
        if batch_id:
            rows = self.spark.read.parquet(f"{self.out_root}/manifest/{batch_id - 1}").collect()
            self.state.versions = {(r.name, r.bucket): r.version for r in rows if r.name}
            self.last_seq = next(r.last_seq for r in rows if not r.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._resume(batch_id)
        published = lambda name: f"{self.out_root}/{name}/batch_id={batch_id}"
        write(batch.dropDuplicates(["seq"]), published("received"))
        commands = self.spark.read.schema(schemas.ORDER_COMMANDS).parquet(published("received"))
        first, last, n = commands.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
        late = n > 0 and self.last_seq is not None and first <= self.last_seq
        if late:
            earlier = _published(self.spark, self.out_root, "received", _ddl(schemas.ORDER_COMMANDS)).where(F.col("batch_id") < batch_id)
            commands = cut_lineage(commands.join(earlier.where(F.col("seq").between(first, last)).select("seq"), "seq", "left_anti"))
            n = commands.count()
            late = n > 0 and commands.agg(F.min("seq")).first()[0] < self.last_seq
        if n:
            outcome = self._decide_again(commands, earlier.drop("batch_id"), batch_id) if late else self._decide(commands, n)
            write(outcome, published("outcome"))
            self._keep(self.spark.read.schema(live.OUTCOME).parquet(published("outcome")), batch_id, n <= self.few and not late)
        self.last_seq = max((s for s in (self.last_seq, last) if s is not None), default=None)
        # Written last: a batch with a manifest has written everything.
        rows = [(name, bucket, version, None) for (name, bucket), version in self.state.versions.items()]
        write(self.spark.createDataFrame([*rows, (None, None, None, self.last_seq)], "name string, bucket int, version long, last_seq long").coalesce(1),
              f"{self.out_root}/manifest/{batch_id}")
        self.last_batch = batch_id

    def _decide(self, commands: DataFrame, n: int) -> DataFrame:
        """Outcome of commands that come after all others."""
        places = commands.where("op in ('create', 'cancel_item')").select(F.explode(F.filter(_nodes(), lambda node: ~node.startswith("order "))).alias("key"))
        held = self.state.lookup("places", places.distinct()).select("order_id")
        ids = cut_lineage(commands.where("order_id is not null").select("order_id").unionByName(held).distinct())
        kept = self.state.lookup("orders", ids)
        if n <= self.few:
            return live.apply_commands(commands, kept)
        kept = cut_lineage(kept)
        result = replay_order_commands(commands, _as_tables(kept))
        changed = result.steps.select("order_id").distinct()
        return _replayed(result, changed, kept)

    def _decide_again(self, commands: DataFrame, earlier: DataFrame, batch_id: int) -> DataFrame:
        """Outcome of all that hangs together with commands of which some come before others already decided."""
        connected = cut_lineage(connected_commands(earlier.unionByName(commands), commands))
        ids = connected.where("order_id is not null").select("order_id").distinct()
        before = self.state.lookup("orders", ids)
        result = replay_order_commands(connected)
        ids = ids.join(before.select("order_id").unionByName(result.created_ids).distinct(), "order_id", "left_semi")
        outcome = _replayed(result, ids, before)
        told = changes(self.spark, self.out_root, batch_id).select(F.col("seq").alias("_seq"), F.struct("error", "type", "changed_id", "document").alias("_told"))
        news = outcome.join(told, F.col("change.seq") == F.col("_seq"), "left").where(
            "_told is null or not (_told <=> struct(change.error, change.type, change.changed_id, change.document))")
        return news.select("change", "kept", "before")

    def _keep(self, outcome: DataFrame, batch_id: int, few: bool) -> None:
        kept = outcome.where("kept is not null").select("kept.*")
        lines = kept.select(F.explode(F.transform("lines", lambda line: F.concat(F.lit("line "), line["id"].cast("string")))).alias("key"), "order_id")
        tables = kept.where("order.status = 'active'").select(F.concat(F.lit("table "), F.col("order.table_number").cast("string")).alias("key"), "order_id")
        # Three independent writes, each too small to fill the cluster when a few commands arrive.
        with ThreadPoolExecutor(3) as pool:
            for done in [pool.submit(self.state.replace, "orders", kept, batch_id, few=few),
                         pool.submit(self.state.replace, "places", lines.unionByName(tables), batch_id, tables.select("key"), few),
                         pool.submit(write, _day_changes(outcome), f"{self.out_root}/days/batch_id={batch_id}")]:
                done.result()


def _day_changes(outcome: DataFrame) -> DataFrame:
    """What changed orders add to their creation day as they are now, less what they had added before."""
    changed = outcome.where("kept is not null")
    sides = changed.select(F.lit(1).alias("sign"), "kept.order.*").unionByName(changed.select(F.lit(-1).alias("sign"), "before.*"))
    paid = F.col("status") == "paid"
    return sides.where("created_at is not null").groupBy(F.to_date("created_at").alias("date")).agg(
        F.sum("sign").alias("orders"), F.sum(F.when(paid, F.col("total_amount") * F.col("sign"))).cast("decimal(20,2)").alias("cash"),
        F.sum(F.when(paid, F.col("sign"))).alias("paid"), F.sum(F.when(F.col("status") == "cancelled", F.col("sign"))).alias("cancelled"))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def run_order_stream(spark: SparkSession, source: str, out_root: str, until_drained: bool = True, files_per_batch: int | None = None,
                     few: int = FEW_COMMANDS) -> StreamingQuery:
    """Start (or resume, from ``out_root/_checkpoint``) the stream of order commands.

    ``until_drained`` processes what is available and stops (``availableNow``);
    otherwise the stream keeps running and looks for new commands every 5 seconds.
    """
    writer = (read_command_stream(spark, source, files_per_batch).writeStream
              .foreachBatch(OrderStream(spark, out_root, few))
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if until_drained else writer.trigger(processingTime=BOARD_REFRESH)
    return writer.start()


def _published(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    """All rows that any batch published under ``name``; none before the first has."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(f"{out_root}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id long")


def changes(spark: SparkSession, out_root: str, before: int | None = None) -> DataFrame:
    """What became of every command by the latest word on it: ``live.CHANGE`` and ``batch_id``; ``before`` leaves out later batches."""
    rows = _published(spark, out_root, "outcome", _ddl(live.OUTCOME)).where("change is not null")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy("change.seq").agg(F.max("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    corrected = broadcast_if_small(latest.select("seq", F.col("batch_id").alias("_latest")))
    told = rows.select("change.*", "batch_id")
    return told.join(corrected, "seq", "left").where("_latest is null or _latest = batch_id").drop("_latest")


def events(spark: SparkSession, out_root: str) -> DataFrame:
    """``seq, type, order_id, table_number, document`` of every applied command."""
    applied = changes(spark, out_root).where("type is not null")
    return applied.select("seq", "type", F.col("changed_id").alias("order_id"), F.coalesce("document.table_number", "table_number").alias("table_number"), "document")


def daily_figures(spark: SparkSession, out_root: str) -> DataFrame:
    """Cash, paid and cancelled counts per creation day that has orders."""
    days = _published(spark, out_root, "days", "date date, orders long, cash decimal(20,2), paid long, cancelled long").groupBy("date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "cash", "paid", "cancelled")])
    return days.where("orders > 0").select("date", F.col("cash").cast("decimal(20,2)").alias("total_cash"), F.col("paid").alias("paid_orders"),
                                           F.col("cancelled").alias("cancelled_orders"))


def current_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """``live.KEPT_ORDER`` rows after the last finished batch."""
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/manifest/(\d+)/", 1).cast("long")
    try:
        last = spark.read.parquet(f"{out_root}/manifest/*").agg(F.max(batch)).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], live.KEPT_ORDER)
    stream = OrderStream(spark, out_root)
    stream._resume(last + 1)
    return stream.state.read("orders")


def board(spark: SparkSession, out_root: str, waiters: DataFrame, sessions: DataFrame, as_of: dt.datetime, flag_new: bool = False) -> DataFrame:
    """The kitchen's orders of the last 180 days at ``as_of``, after the last finished batch.

    Orders are kept with their lines, so the names are the only join.
    """
    kept = current_orders(spark, out_root).where("order is not null").select("order.*", "lines")
    recent = with_fallback_names(kept.where(since_midnight("created_at", as_of, BOARD_DAYS)), waiters, sessions)
    return recent.select(*schemas.ORDER_COLUMNS, "waiter_name", nested_lines(F.col("lines"), as_of if flag_new else None).alias("items"))


def refresh_while_running(query: StreamingQuery, publish: Callable[[dt.datetime], None], seconds: float = 5.0) -> None:
    """Call ``publish`` with the time every ``seconds``, commands or none, and once more when the stream has ended."""
    ended = False
    while not ended:
        started = time.monotonic()
        ended = not query.isActive
        publish(dt.datetime.now())
        if not ended:
            query.awaitTermination(max(0.1, seconds - (time.monotonic() - started)))


def appended(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Every batch's rows of an appended view (decisions, events, alerts)."""
    return spark.read.parquet(f"{out_root}/{name}").drop("batch_id")


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new folder for one stream run, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{label}-{uuid.uuid4().hex}"
