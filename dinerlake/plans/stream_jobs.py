"""Replay, intake and streaming jobs over a snapshot folder.

The streaming jobs run their Structured Streaming query over the snapshot's
log until it is drained (``availableNow``), into a folder under the session's
checkpoint folder, and return the final state of their view, which equals the
batch replay of the same log. One stream feeds all views of a log: within a
session, the views of the same log resume the same query from its checkpoint,
so a later call only processes files that arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.operators import history, intake, replay, reports
from dinerlake.plans.quality_jobs import PARSED_REQUESTS_SQL
from dinerlake.session import resolve_as_of
from dinerlake.sources.requests import parse_order_requests
from dinerlake.sources.tables import Snapshot, table_path
from dinerlake.streaming import dimensions, orders
from dinerlake.streaming import requests as request_stream


def replay_order_commands(spark: SparkSession, root: str) -> DataFrame:
    """Orders left after applying the whole command log one command at a time."""
    result = replay.replay_order_commands(Snapshot(spark, root).order_commands)
    return result.orders


def write_replay(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the replayed orders, lines, cancellations and rejects into a new folder."""
    result = replay.replay_order_commands(Snapshot(spark, root).order_commands)
    for name, df in (("dining_orders", result.orders), ("order_items", result.items),
                     ("cancellations", result.cancellations), ("rejects", result.rejects)):
        df.write.mode("errorifexists").parquet(f"{out_root}/{name}.parquet")


def order_log_applied(spark: SparkSession, root: str, seqs: tuple[int, int] | None = None) -> replay.ReplayResult:
    """The snapshot's order tables after its command log; ``seqs`` applies only commands from the first up to the second."""
    s = Snapshot(spark, root)
    given = replay.ReplayState(s.dining_orders, s.order_items, s.cancellations,
                               s.dining_orders.select(F.col("id").alias("order_id")))
    commands = s.order_commands if seqs is None else s.order_commands.where(F.col("seq").between(*seqs))
    return replay.replay_order_commands(commands, given, parents=(s.waiters, s.daily_sessions))


def apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """All orders after applying the whole command log to the current tables."""
    result = order_log_applied(spark, root)
    return result.orders


def write_order_log_applied(spark: SparkSession, root: str, out_root: str, seqs: tuple[int, int] | None = None) -> None:
    """Write the changed orders, lines and cancellations, and the refused commands, into a new folder."""
    result = order_log_applied(spark, root, seqs)
    for name, df in (("dining_orders", result.orders), ("order_items", result.items),
                     ("cancellations", result.cancellations), ("rejects", result.rejects)):
        df.write.mode("errorifexists").parquet(f"{out_root}/{name}.parquet")


def cash_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose counted sales are not the cash taken, after the log was applied to the current tables."""
    result = order_log_applied(spark, root)
    return history.cash_against_sales(result)


def _refreshed_sales(spark: SparkSession, root: str, known: DataFrame | None = None) -> DataFrame:
    given, result = Snapshot(spark, root).dining_orders, order_log_applied(spark, root)
    changed = result.steps.select(F.col("order_id").alias("id")).distinct()
    known = reports.paid_sales(given, "daily") if known is None else known
    return reports.refreshed_days(known, given.join(changed, "id", "left_semi"), result.orders.join(changed, "id", "left_semi"))


def refresh_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Days whose paid-order count or sales the command log changed, with the old and new figures."""
    return _refreshed_sales(spark, root).where("old_order_count <> new_order_count or old_total_sales <> new_total_sales")


def write_refreshed_sales(spark: SparkSession, root: str, out_root: str, known: str | None = None) -> None:
    """Write daily sales brought up to date with the log, and the weeks and months they add up to, into a new folder.

    ``known`` names the daily sales that an earlier run wrote; without it they are worked out from the current orders.
    """
    fresh = _refreshed_sales(spark, root, spark.read.parquet(known) if known else None)
    days = fresh.where("new_order_count > 0").select("period", F.col("new_order_count").alias("order_count"), F.col("new_total_sales").alias("total_sales"))
    for grain, rows in (("daily", days), ("weekly", reports.merged_sales(days, "weekly")), ("monthly", reports.merged_sales(days, "monthly"))):
        rows.write.mode("errorifexists").parquet(f"{out_root}/{grain}")


def raw_requests_result(spark: SparkSession, root: str, earlier: str | None = None) -> intake.RequestsApplied:
    """The requests of a snapshot applied to its tables, or to those that an ``earlier`` run wrote and to requests new since."""
    s, tables = Snapshot(spark, root), Snapshot(spark, earlier or root)
    state = replay.ReplayState(tables.dining_orders, tables.order_items, tables.cancellations,
                               tables.dining_orders.select(F.col("id").alias("order_id")))
    handled = spark.read.parquet(f"{earlier}/handled_requests.parquet") if earlier else None
    return intake.apply_requests(parse_order_requests(s.raw_requests), state, s.waiters, tables.daily_sessions, handled)


def apply_raw_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request the order system received with its outcome and the order's total right after it."""
    result = raw_requests_result(spark, root)
    return result.report


def write_requests_applied(spark: SparkSession, root: str, out_root: str, earlier: str | None = None) -> None:
    """Write the tables after all requests, the refused ones with their bodies, and which were handled, into a new folder.

    ``earlier`` names the folder of the run before: its tables are carried on, and requests that it handled are not applied again.
    """
    result = raw_requests_result(spark, root, earlier)
    refused = result.report.where("error is not null").join(Snapshot(spark, root).raw_requests.select("seq", "received_at", "method", "path", "body"), "seq")
    for name, df in (("dining_orders", result.orders), ("order_items", result.items), ("cancellations", result.cancellations),
                     ("daily_sessions", result.sessions), ("rejects", refused), ("handled_requests", result.ledger)):
        df.write.mode("errorifexists").parquet(f"{out_root}/{name}.parquet")


def order_intake_result(spark: SparkSession, root: str, handled: DataFrame | None = None) -> intake.IntakeResult:
    s = Snapshot(spark, root)
    return intake.order_intake(parse_order_requests(s.raw_requests), s.dining_orders, s.order_items, s.waiters,
                               handled)


def order_intake(spark: SparkSession, root: str) -> DataFrame:
    """Every raw new-order request with its outcome, total and new order id."""
    return order_intake_result(spark, root).report


def write_order_intake(spark: SparkSession, root: str, out_root: str, ledger: str | None = None) -> None:
    """Write the new order tables, refusals and the request ledger into a new folder.

    ``ledger`` names the ledger an earlier intake wrote; requests in it are
    not added again.
    """
    handled = spark.read.parquet(ledger) if ledger else None
    result = order_intake_result(spark, root, handled)
    result.orders.write.mode("errorifexists").parquet(f"{out_root}/dining_orders.parquet")
    result.items.write.mode("errorifexists").parquet(f"{out_root}/order_items.parquet")
    result.rejects.write.mode("errorifexists").parquet(f"{out_root}/rejects.parquet")
    result.ledger.write.mode("errorifexists").parquet(f"{out_root}/intake_ledger.parquet")


# Output folder of each log's stream in this process: (application, log, its files, clock) -> folder.
_STREAM_FOLDERS: dict[tuple, str] = {}


def _stream_folder(spark: SparkSession, label: str, source: str, *key, beside: tuple[str, ...] = ()) -> str:
    """The folder of an earlier run over the very same files, or a new one."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = [r[0] for path in (source, *beside) for r in spark.read.parquet(path).select(
        F.xxhash64(*file)).distinct().collect()]
    ident = (spark.sparkContext.applicationId, label, source, tuple(sorted(files)), *key)
    if ident not in _STREAM_FOLDERS:
        _STREAM_FOLDERS[ident] = orders.scratch_root(spark, label)
    return _STREAM_FOLDERS[ident]


def run_order_stream(spark: SparkSession, root: str, out_root: str | None = None) -> str:
    """Drain the snapshot's command log through the order stream; returns its folder."""
    source = table_path(root, "order_commands")
    out_root = out_root or _stream_folder(spark, "orders", source)
    orders.run_order_stream(spark, source, out_root).awaitTermination()
    return out_root


def stream_admission(spark: SparkSession, root: str) -> DataFrame:
    """Admission decisions of every create, as the stream made them."""
    decided = orders.changes(spark, run_order_stream(spark, root))
    return decided.where(F.col("op") == "create").select("seq", "order_id", "table_number", "error")


def stream_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change event of every applied order command, with the order's table."""
    return orders.events(spark, run_order_stream(spark, root)).drop("document")


def repair_late_commands(spark: SparkSession, root: str) -> DataFrame:
    """The last decision on every command of the log, in whatever order the commands arrived."""
    return orders.changes(spark, run_order_stream(spark, root)).select("seq", "op", "order_id", "error")


def order_change_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every change event of the log with the order's document as it stood right after the change."""
    s = Snapshot(spark, root)
    result = replay.replay_order_commands(s.order_commands)
    return history.change_documents(result, s.waiters)


def replay_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every command of the log that the one-by-one replay refuses, with its code."""
    result = replay.replay_order_commands(Snapshot(spark, root).order_commands)
    return result.decisions.where("error is not null").select("seq", "op", "error")


def stream_ready_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per applied ready command, for all waiters."""
    told = orders.events(spark, run_order_stream(spark, root))
    return told.where(F.col("type") == "order_ready").select("seq", "order_id", "table_number")


def stream_order_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The kitchen board after the whole log has streamed through."""
    s = Snapshot(spark, root)
    return orders.board(spark, run_order_stream(spark, root), s.waiters, s.daily_sessions, resolve_as_of(spark, as_of))


def live_kitchen_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The kitchen screen, new lines flagged, after the whole log has streamed through."""
    s = Snapshot(spark, root)
    return orders.board(spark, run_order_stream(spark, root), s.waiters, s.daily_sessions, resolve_as_of(spark, as_of), flag_new=True)


def run_live_kitchen_board(spark: SparkSession, root: str, out_root: str) -> None:
    """Follow the command log until the process is stopped, with a new board in ``out_root/live_board`` every 5 seconds.

    A later run with the same ``out_root`` goes on where this one stopped.
    """
    s = Snapshot(spark, root)
    query = orders.run_order_stream(spark, table_path(root, "order_commands"), out_root, until_drained=False)

    def publish(now: dt.datetime) -> None:
        board = orders.board(spark, out_root, s.waiters, s.daily_sessions, now, flag_new=True)
        board.write.mode("errorifexists").parquet(f"{out_root}/live_board/refreshed_at={now:%Y%m%dT%H%M%S%f}")

    orders.refresh_while_running(query, publish)


def stream_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Cash, paid and cancelled counts per creation day after the whole log."""
    return orders.daily_figures(spark, run_order_stream(spark, root))


def stream_parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed commands decoded from the raw request feed as it streamed in."""
    source = table_path(root, "raw_requests")
    out_root = _stream_folder(spark, "requests", source)
    request_stream.run_request_decoder(spark, source, out_root).awaitTermination()
    return orders.appended(spark, out_root, "commands")


def _dimension_events(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    menu_out = _stream_folder(spark, "menu", table_path(root, "menu_changes"), beside=(table_path(root, "menu_items"),))
    staff_out = _stream_folder(spark, "staff", table_path(root, "staff_changes"), beside=tuple(
        table_path(root, t) for t in ("waiters", "daily_sessions", "dining_orders", "order_items", "cancellations")))
    refs = (s.daily_sessions, s.dining_orders, s.order_items, s.cancellations)
    menu_q = dimensions.run_dimension_log(spark, "menu", table_path(root, "menu_changes"), menu_out, s.menu_items)
    staff_q = dimensions.run_dimension_log(spark, "staff", table_path(root, "staff_changes"), staff_out, s.waiters,
                                           refs)
    menu_q.awaitTermination()
    staff_q.awaitTermination()
    return orders.appended(spark, menu_out, "events").unionByName(orders.appended(spark, staff_out, "events"))


def stream_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Change events of every applied menu and staff edit, as the streams applied them."""
    return _dimension_events(spark, root)


def stream_route_events(spark: SparkSession, root: str) -> DataFrame:
    """Every order, menu and staff event with each screen it refreshes."""
    order_events = orders.events(spark, run_order_stream(spark, root)).select(
        F.lit("order").alias("source"), "seq", "type")
    return dimensions.route_events(order_events.unionByName(_dimension_events(spark, root)))


# ---------------------------------------------------------------------------
# SQL statement for the intake report (decoding as in ``quality_jobs``).

ORDER_INTAKE_SQL = """
WITH p AS ({parsed}),
v AS (
  SELECT *, CASE
    WHEN error IS NOT NULL THEN error
    WHEN table_number IS NULL OR table_number = 0 OR waiter_id IS NULL OR waiter_id = 0
         OR items IS NULL OR len(items) = 0 THEN 'missing_fields'
    WHEN table_number < 1 THEN 'invalid_table'
    WHEN list_bool_or(list_transform(items, lambda i: i.name IS NULL OR i.name = '' OR i.quantity IS NULL
         OR i.quantity = 0 OR i.price IS NULL OR i.price = 0 OR i.quantity < 1 OR i.price < 0)) THEN 'invalid_item'
    WHEN waiter_id NOT IN (SELECT id FROM waiters) THEN 'constraint'
  END AS err
  FROM p WHERE op = 'create'),
f AS (SELECT table_number, min(seq) AS first FROM v
      WHERE err IS NULL AND table_number NOT IN
        (SELECT table_number FROM dining_orders WHERE status = 'active' AND table_number IS NOT NULL)
      GROUP BY table_number),
d AS (SELECT v.seq, v.items, coalesce(v.err IS NULL AND v.seq = f.first, false) AS accepted,
             coalesce(v.err, CASE WHEN v.seq = f.first THEN NULL ELSE 'table_busy' END) AS error
      FROM v LEFT JOIN f ON f.table_number = v.table_number)
SELECT seq, accepted, error,
       CASE WHEN accepted THEN CAST(list_sum(list_transform(items, lambda i: i.price * i.quantity)) AS DECIMAL(10,2))
       END AS total_amount,
       CASE WHEN accepted THEN (SELECT coalesce(max(id), 0) FROM dining_orders) + seq END AS order_id
FROM d
""".replace("{parsed}", PARSED_REQUESTS_SQL)


# ---------------------------------------------------------------------------
# The replay in SQL: table admission as a per-table recursive fold, the rest as
# joins. Used for the replay and the stream views that equal it.

REPLAY_CTES = """
WITH RECURSIVE
c AS (SELECT DISTINCT ON (seq) * FROM order_commands),
creates AS (
  SELECT *, CASE
    WHEN table_number IS NULL OR table_number = 0 OR waiter_id IS NULL OR waiter_id = 0
         OR items IS NULL OR len(items) = 0 THEN 'missing_fields'
    WHEN table_number < 1 THEN 'invalid_table'
    WHEN list_bool_or(list_transform(items, lambda i: i.name IS NULL OR i.name = '' OR i.quantity IS NULL
         OR i.quantity = 0 OR i.price IS NULL OR i.price = 0 OR i.quantity < 1 OR i.price < 0)) THEN 'invalid_item'
  END AS verr
  FROM c WHERE op = 'create'),
firsts AS (SELECT order_id, min(seq) AS first_seq FROM creates WHERE verr IS NULL GROUP BY order_id),
checked AS (
  SELECT cr.*, CASE WHEN verr IS NOT NULL THEN verr WHEN cr.seq <> f.first_seq THEN 'constraint' END AS cerr
  FROM creates cr LEFT JOIN firsts f ON f.order_id = cr.order_id),
enders AS (SELECT order_id, seq FROM c
           WHERE op IN ('ready', 'pay', 'delete') OR (op = 'cancel_order' AND reason IS NOT NULL)),
cand AS (
  SELECT k.seq, k.table_number,
         (SELECT min(e.seq) FROM enders e WHERE e.order_id = k.order_id AND e.seq > k.seq) AS end_seq,
         row_number() OVER (PARTITION BY k.table_number ORDER BY k.seq) AS rn
  FROM checked k WHERE cerr IS NULL),
fold(table_number, rn, seq, accepted, never, until) AS (
  SELECT table_number, rn, seq, true, end_seq IS NULL, end_seq FROM cand WHERE rn = 1
  UNION ALL
  SELECT n.table_number, n.rn, n.seq,
         NOT f.never AND (f.until IS NULL OR n.seq > f.until),
         CASE WHEN NOT f.never AND (f.until IS NULL OR n.seq > f.until) THEN n.end_seq IS NULL ELSE f.never END,
         CASE WHEN NOT f.never AND (f.until IS NULL OR n.seq > f.until) THEN n.end_seq ELSE f.until END
  FROM fold f JOIN cand n ON n.table_number = f.table_number AND n.rn = f.rn + 1),
admitted AS (SELECT k.* FROM checked k JOIN fold f ON f.seq = k.seq WHERE f.accepted),
lives AS (
  SELECT a.order_id, a.seq AS born, a.table_number,
         (SELECT min(d.seq) FROM c d WHERE d.op = 'delete' AND d.order_id = a.order_id AND d.seq > a.seq) AS died
  FROM admitted a),
others AS (
  SELECT x.*, l.order_id IS NOT NULL AS exists_now FROM c x
  LEFT JOIN lives l ON l.order_id = x.order_id AND l.born < x.seq AND (l.died IS NULL OR x.seq <= l.died)
  WHERE x.op IN ('add_items', 'cancel_order', 'ready', 'pay', 'delete')),
applied AS (
  SELECT * FROM others WHERE exists_now
    AND NOT (op = 'add_items' AND (items IS NULL OR len(items) = 0 OR list_bool_or(list_transform(items,
             lambda i: i.name IS NULL OR i.quantity IS NULL OR i.price IS NULL))))
    AND NOT (op = 'cancel_order' AND reason IS NULL)),
line_rows AS (
  SELECT u.i.id AS line_id, s.order_id, s.seq AS born, u.i.price * u.i.quantity AS amount
  FROM (SELECT seq, order_id, unnest(items) AS i FROM admitted
        UNION ALL SELECT seq, order_id, unnest(items) AS i FROM applied WHERE op = 'add_items') u
  JOIN (SELECT seq, order_id FROM admitted UNION ALL SELECT seq, order_id FROM applied WHERE op = 'add_items') s
    ON s.seq = u.seq),
line_life AS (SELECT l.*, v.died FROM line_rows l JOIN lives v ON v.order_id = l.order_id),
line_cancels AS (
  SELECT x.seq, x.reason, x.item_id, arg_max(l.order_id, l.born) AS line_order,
         arg_max(l.amount, l.born) AS amount, max(l.born) AS line_born, count(l.line_id) AS hits
  FROM c x
  LEFT JOIN line_life l ON l.line_id = x.item_id AND l.born < x.seq AND (l.died IS NULL OR x.seq < l.died)
  WHERE x.op = 'cancel_item'
  GROUP BY x.seq, x.reason, x.item_id),
item_applied AS (SELECT * FROM line_cancels WHERE hits > 0 AND reason IS NOT NULL),
events AS (
  SELECT a.seq, 'new_order' AS type, a.order_id FROM admitted a
  UNION ALL
  SELECT seq, CASE op WHEN 'add_items' THEN 'order_updated' WHEN 'cancel_order' THEN 'order_cancelled'
                      WHEN 'ready' THEN 'order_ready' WHEN 'pay' THEN 'order_paid' ELSE 'order_deleted' END,
         order_id FROM applied
  UNION ALL
  SELECT seq, 'item_cancelled', line_order FROM item_applied),
final_orders AS (
  SELECT a.order_id AS id, a.table_number, a.waiter_id,
         coalesce((SELECT arg_max(CASE p.op WHEN 'ready' THEN 'ready' WHEN 'pay' THEN 'paid' ELSE 'cancelled' END,
                                  p.seq)
                   FROM applied p WHERE p.order_id = a.order_id AND p.op IN ('ready', 'pay', 'cancel_order')),
                  'active') AS status,
         CAST(list_sum(list_transform(a.items, lambda i: i.price * i.quantity))
              + coalesce((SELECT sum(list_sum(list_transform(p.items, lambda i: i.price * i.quantity)))
                          FROM applied p WHERE p.order_id = a.order_id AND p.op = 'add_items'), 0)
              - coalesce((SELECT sum(t.amount) FROM item_applied t WHERE t.line_order = a.order_id), 0)
              AS DECIMAL(10,2)) AS total_amount,
         a.ts AS created_at,
         (SELECT arg_max(p.ts, p.seq) FROM applied p WHERE p.order_id = a.order_id AND p.op = 'pay') AS paid_at,
         a.session_id
  FROM admitted a JOIN lives l ON l.order_id = a.order_id WHERE l.died IS NULL),
line_full AS (
  SELECT u.i.id AS id, u.order_id, u.i.name AS name, u.i.quantity AS quantity, u.i.price AS price,
         u.ts AS added_at, u.seq AS born
  FROM (SELECT seq, order_id, ts, unnest(items) AS i FROM admitted
        UNION ALL SELECT seq, order_id, ts, unnest(items) AS i FROM applied WHERE op = 'add_items') u),
final_lines AS (
  SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM item_applied t WHERE t.item_id = f.id AND t.line_born = f.born)
                     OR EXISTS (SELECT 1 FROM applied p WHERE p.op = 'cancel_order' AND p.order_id = f.order_id
                                AND p.seq > f.born)
                   THEN 'cancelled' ELSE 'active' END AS status
  FROM line_full f JOIN lives v ON v.order_id = f.order_id WHERE v.died IS NULL)
"""

REPLAYED_ORDERS_SQL = REPLAY_CTES + "SELECT * FROM final_orders"

CREATE_DECISIONS_SQL = REPLAY_CTES + """
SELECT k.seq, k.order_id, k.table_number,
       CASE WHEN k.cerr IS NOT NULL THEN k.cerr WHEN a.seq IS NULL THEN 'table_busy' END AS error
FROM checked k LEFT JOIN admitted a ON a.seq = k.seq
"""

READY_ALERTS_SQL = REPLAY_CTES + """
SELECT p.seq, p.order_id, l.table_number FROM applied p JOIN lives l ON l.order_id = p.order_id
WHERE p.op = 'ready'
"""

ORDER_EVENTS_SQL = REPLAY_CTES + """
SELECT e.seq, e.type, e.order_id, l.table_number FROM events e LEFT JOIN lives l ON l.order_id = e.order_id
"""

DAILY_FIGURES_AFTER_LOG_SQL = REPLAY_CTES + """
SELECT CAST(created_at AS DATE) AS date,
       coalesce(sum(total_amount) FILTER (WHERE status = 'paid'), 0) AS total_cash,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM final_orders WHERE created_at IS NOT NULL GROUP BY 1
"""


# Applied menu and staff edits, from a plain fold of each id's edits in seq order.
_MENU_EVENTS = """
menu_steps AS (SELECT DISTINCT ON (seq) * FROM menu_changes),
menu_o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM menu_steps),
menu_f(id, rn, seq, ex, applied) AS (
  SELECT DISTINCT o.id, 0, CAST(NULL AS BIGINT), m.id IS NOT NULL, false
  FROM menu_o o LEFT JOIN menu_items m ON m.id = o.id
  UNION ALL
  SELECT f.id, o.rn, o.seq,
    CASE WHEN o.op = 'add' AND o.name IS NOT NULL AND o.price IS NOT NULL THEN true
         WHEN o.op = 'delete' THEN false ELSE f.ex END,
    (o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL)
      OR (o.op = 'update' AND f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL)
      OR (o.op = 'delete' AND f.ex)
  FROM menu_f f JOIN menu_o o ON o.id = f.id AND o.rn = f.rn + 1),
menu_events AS (SELECT 'menu' AS source, seq, 'menu_updated' AS type FROM menu_f WHERE applied),
staff_steps AS (SELECT DISTINCT ON (seq) * FROM staff_changes),
staff_refs AS (
  SELECT waiter_id AS id FROM daily_sessions UNION SELECT waiter_id FROM dining_orders
  UNION SELECT added_by FROM order_items UNION SELECT canceled_by FROM cancellations),
staff_o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
                   id IN (SELECT id FROM staff_refs WHERE id IS NOT NULL) AS referenced FROM staff_steps),
staff_f(id, rn, seq, ex, applied, kind) AS (
  SELECT DISTINCT o.id, 0, CAST(NULL AS BIGINT), w.id IS NOT NULL, false, CAST(NULL AS VARCHAR)
  FROM staff_o o LEFT JOIN waiters w ON w.id = o.id
  UNION ALL
  SELECT f.id, o.rn, o.seq,
    CASE WHEN o.op = 'add' AND o.name IS NOT NULL THEN true
         WHEN o.op = 'delete' AND NOT o.referenced THEN false ELSE f.ex END,
    (o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL) OR (o.op = 'delete' AND f.ex AND NOT o.referenced),
    CASE WHEN o.op = 'add' THEN 'waiter_added' ELSE 'waiter_deleted' END
  FROM staff_f f JOIN staff_o o ON o.id = f.id AND o.rn = f.rn + 1),
staff_events AS (SELECT 'staff' AS source, seq, kind AS type FROM staff_f WHERE applied)
"""

DIMENSION_EVENTS_SQL = ("WITH RECURSIVE" + _MENU_EVENTS
                        + "SELECT * FROM menu_events UNION ALL SELECT * FROM staff_events")

# Screens each event refreshes, as in ``streaming.dimensions.EVENT_VIEWS``.
_ROUTES = ", ".join(f"('{event}', '{view}')" for event, views in dimensions.EVENT_VIEWS.items() for view in views)

ROUTED_EVENTS_SQL = REPLAY_CTES.replace("WITH RECURSIVE", "WITH RECURSIVE" + _MENU_EVENTS + ",", 1) + f"""
, routes(type, view) AS (VALUES {_ROUTES}),
all_events AS (
  SELECT 'order' AS source, seq, type FROM events
  UNION ALL SELECT * FROM menu_events UNION ALL SELECT * FROM staff_events)
SELECT e.source, e.seq, e.type, r.view FROM all_events e JOIN routes r ON r.type = e.type
"""

BOARD_AFTER_LOG_SQL = REPLAY_CTES + """
, nested AS (
  SELECT order_id, list({'id': id, 'name': name, 'quantity': quantity, 'price': price, 'status': status,
                         'added_at': added_at} ORDER BY added_at ASC NULLS LAST, id) AS items
  FROM final_lines GROUP BY order_id),
session_names AS (SELECT s.id, w.name FROM daily_sessions s JOIN waiters w ON w.id = s.waiter_id)
SELECT o.*, coalesce(w.name, sn.name) AS waiter_name, coalesce(n.items, []) AS items
FROM final_orders o
LEFT JOIN waiters w ON w.id = o.waiter_id
LEFT JOIN session_names sn ON sn.id = o.session_id
LEFT JOIN nested n ON n.order_id = o.id
WHERE o.created_at >= TIMESTAMP '{cut180}'
"""

LIVE_BOARD_SQL = BOARD_AFTER_LOG_SQL.replace("'added_at': added_at}", """'added_at': added_at,
                         'is_new': coalesce(added_at > TIMESTAMP '{as_of}' - INTERVAL 30 SECOND, false)}""")

REPLAY_REJECTS_SQL = REPLAY_CTES + """
SELECT k.seq, k.op, coalesce(k.cerr, 'table_busy') AS error
FROM checked k LEFT JOIN admitted a ON a.seq = k.seq WHERE a.seq IS NULL
UNION ALL
SELECT seq, op, CASE WHEN NOT exists_now THEN 'not_found' ELSE 'constraint' END
FROM others WHERE seq NOT IN (SELECT seq FROM applied)
UNION ALL
SELECT seq, 'cancel_item', CASE WHEN hits = 0 THEN 'not_found' ELSE 'constraint' END
FROM line_cancels WHERE NOT (hits > 0 AND reason IS NOT NULL)
UNION ALL
SELECT seq, op, 'unknown_op' FROM c
WHERE op IS NULL OR op NOT IN ('create', 'add_items', 'cancel_item', 'cancel_order', 'ready', 'pay', 'delete')
"""
