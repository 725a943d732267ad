"""A plain one-command-at-a-time replay of an order log, used as the expected result."""

from __future__ import annotations

from decimal import Decimal

OPS = {"create", "add_items", "cancel_item", "cancel_order", "ready", "pay", "delete"}


def validation_error(c):
    t, w, items = c["table_number"], c["waiter_id"], c["items"]
    if t is None or t == 0 or w is None or w == 0 or items is None or len(items) == 0:
        return "missing_fields"
    if t < 1:
        return "invalid_table"
    for i in items:
        if (i is None or i["name"] is None or i["name"] == "" or i["quantity"] is None or i["quantity"] == 0
                or i["price"] is None or i["price"] == 0 or i["quantity"] < 1 or i["price"] < 0):
            return "invalid_item"
    return None


def replay(commands, given=((), (), ()), parents=None):
    """``commands``: dicts with the order-command columns. Returns tables as dicts.

    ``given`` holds the orders, lines and cancellations to start from, ``parents``
    the ids of waiters and of sessions that creates may name.
    """
    seen = {}
    for c in commands:
        seen.setdefault(c["seq"], c)
    orders = {o["id"]: dict(o) for o in given[0]}
    lines = [dict(ln) for ln in {ln["id"]: ln for ln in given[1]}.values()]
    cancels = {("given", c["id"]): dict(c) for c in given[2]}
    rejects, events, documents = {}, [], {}

    def changed(seq, kind, order_id):
        events.append((seq, kind))
        of = [dict(ln) for ln in lines if order_id is not None and ln["order_id"] == order_id]
        of.sort(key=lambda ln: (ln["added_at"] is None, ln["added_at"], ln["id"]))
        documents[seq] = (kind, order_id, dict(orders[order_id]) if order_id in orders else None, of)

    claimed_ids = set(orders)
    for seq in sorted(seen):
        c = seen[seq]
        op, oid = c["op"], c["order_id"]
        if op not in OPS:
            rejects[seq] = "unknown_op"
            continue
        if op == "create":
            err = validation_error(c)
            if err is None and oid in claimed_ids:
                err = "constraint"
            if err is None and parents and (c["waiter_id"] not in parents[0] or (
                    c["session_id"] is not None and c["session_id"] not in parents[1])):
                err = "constraint"
            if err is None and any(o["status"] == "active" and o["table_number"] == c["table_number"]
                                   for o in orders.values()):
                err = "table_busy"
            if err:
                rejects[seq] = err
                continue
            claimed_ids.add(oid)
            total = sum((i["price"] * i["quantity"] for i in c["items"]), Decimal("0"))
            orders[oid] = dict(id=oid, table_number=c["table_number"], waiter_id=c["waiter_id"], status="active",
                               total_amount=total, created_at=c["ts"], paid_at=None, session_id=c["session_id"])
            for i in c["items"]:
                lines.append(dict(id=i["id"], order_id=oid, item_name=i["name"], quantity=i["quantity"],
                                  price=i["price"], status="active", added_at=c["ts"], added_by=c["waiter_id"]))
            changed(seq, "new_order", oid)
            continue
        if op == "cancel_item":
            found = [ln for ln in lines if ln["id"] == c["item_id"]]
            if not found:
                rejects[seq] = "not_found"
                continue
            if c["reason"] is None:
                rejects[seq] = "constraint"
                continue
            line = found[-1]
            line["status"] = "cancelled"
            o = orders.get(line["order_id"])
            if o and o["total_amount"] is not None:
                o["total_amount"] -= line["price"] * line["quantity"]
            cancels[seq] = dict(id=seq, order_id=line["order_id"], item_id=c["item_id"], reason=c["reason"],
                                canceled_by=c["waiter_id"], canceled_at=c["ts"], type="item")
            changed(seq, "item_cancelled", line["order_id"])
            continue
        if oid not in orders:
            rejects[seq] = "not_found"
            continue
        o = orders[oid]
        if op == "add_items":
            items = c["items"]
            if not items or any(i is None or i["name"] is None or i["quantity"] is None or i["price"] is None
                                for i in items):
                rejects[seq] = "constraint"
                continue
            for i in items:
                lines.append(dict(id=i["id"], order_id=oid, item_name=i["name"], quantity=i["quantity"],
                                  price=i["price"], status="active", added_at=c["ts"], added_by=c["waiter_id"]))
            if o["total_amount"] is not None:
                o["total_amount"] += sum((i["price"] * i["quantity"] for i in items), Decimal("0"))
            changed(seq, "order_updated", oid)
        elif op == "cancel_order":
            if c["reason"] is None:
                rejects[seq] = "constraint"
                continue
            o["status"] = "cancelled"
            for ln in lines:
                if ln["order_id"] == oid:
                    ln["status"] = "cancelled"
            cancels[seq] = dict(id=seq, order_id=oid, item_id=None, reason=c["reason"], canceled_by=c["waiter_id"],
                                canceled_at=c["ts"], type="full_order")
            changed(seq, "order_cancelled", oid)
        elif op == "ready":
            o["status"] = "ready"
            changed(seq, "order_ready", oid)
        elif op == "pay":
            o["status"] = "paid"
            o["paid_at"] = c["ts"]
            changed(seq, "order_paid", oid)
        elif op == "delete":
            del orders[oid]
            gone = {ln["id"] for ln in lines if ln["order_id"] == oid}
            lines = [ln for ln in lines if ln["order_id"] != oid]
            cancels = {k: v for k, v in cancels.items() if v["order_id"] != oid and v["item_id"] not in gone}
            changed(seq, "order_deleted", oid)
    return dict(orders=list(orders.values()), items=lines, cancellations=list(cancels.values()),
                rejects=rejects, events=events, documents=documents)
