"""Row-at-a-time Python versions of the order-message rules, for testing only.

They read the same Parquet files with pyarrow and apply the rules one message
at a time with ``json.loads`` and exact ``Decimal`` arithmetic.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)
I64 = (-(2 ** 63), 2 ** 63 - 1)
I32 = (-(2 ** 31), 2 ** 31 - 1)
CENT = Decimal("0.01")


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _int(v, lo_hi):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if lo_hi[0] <= v <= lo_hi[1] else None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float, Decimal)):
        return None
    return v if math.isfinite(float(v)) else None


def parse(payload):
    """The typed fields of one payload, or None when it is not a JSON object."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    price = _num(obj.get("price"))
    ts = _num(obj.get("timestamp"))
    event_time = None
    if ts is not None:
        d = Decimal(ts) if not isinstance(ts, float) else Decimal(repr(ts))
        micros = int((d * 1_000_000).to_integral_value(rounding="ROUND_DOWN"))
        event_time = EPOCH + dt.timedelta(microseconds=micros)

    def text(k):
        return obj.get(k) if isinstance(obj.get(k), str) else None

    return {
        "order_id": _int(obj.get("order_id"), I64),
        "user_id": _int(obj.get("user_id"), I64),
        "product_id": _int(obj.get("product_id"), I64),
        "product_title": text("product_title"),
        "category": text("category"),
        "price": None if price is None else float(price),
        "quantity": _int(obj.get("quantity"), I32),
        "event_time": event_time,
    }


def cents(x: float, digits: int):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    d = Decimal(repr(x)).quantize(CENT, rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** (digits - 2) else None


def classify(folder):
    """Per message: parsed fields, money, date key and reject reason."""
    products = {r["product_id"] for r in rows(folder, "dim_product")}
    dates = {r["full_date"]: r["date_id"] for r in rows(folder, "dim_date")}
    out = []
    for m in rows(folder, "order_messages"):
        p = parse(m["payload"])
        rec = dict(m)
        rec["parsed"] = p
        reason = None
        if p is None:
            reason = "malformed"
        else:
            unit = cents(p["price"], 10) if p["price"] is not None else None
            rev = None
            if p["price"] is not None and p["quantity"] is not None:
                rev = cents(p["price"] * float(p["quantity"]), 12)
            date_id = dates.get(p["event_time"].date()) if p["event_time"] else None
            rec.update(unit_price=unit, revenue=rev, date_id=date_id)
            if None in (p["order_id"], p["user_id"], p["quantity"], p["price"]):
                reason = "missing_field"
            elif unit is None or rev is None:
                reason = "bad_value"
            elif p["product_id"] is not None and p["product_id"] not in products:
                reason = "unknown_product"
            elif date_id is None:
                reason = "no_date"
        rec["reason"] = reason
        out.append(rec)
    return out


def load(folder):
    """Loaded rows (without sale_id/created_at) and the outcome counts.

    Each classified message also gets its ``fate`` and its place in arrival order.
    """
    classified = classify(folder)
    stored = {(r["order_id"], r["product_id"]) for r in rows(folder, "fact_sales")
              if r["product_id"] is not None}
    classified.sort(key=lambda r: (r["msg_time"], r["msg_partition"], r["msg_offset"]))
    valid = [r for r in classified if r["reason"] is None]
    seen = set()
    loaded = []
    for place, r in enumerate(classified):
        r.update(place=place, fate=r["reason"] or "duplicate")
    for r in valid:
        p = r["parsed"]
        key = (p["order_id"], p["product_id"])
        if p["product_id"] is not None:
            if key in seen or key in stored:
                seen.add(key)
                continue
            seen.add(key)
        r["fate"] = "inserted"
        loaded.append((p["order_id"], p["user_id"], p["product_id"], r["date_id"], p["quantity"],
                       r["unit_price"], r["revenue"]))
    users = {r["user_id"] for r in rows(folder, "dim_user")}
    inferred = sorted({r["parsed"]["user_id"] for r in classified
                       if r["parsed"] is not None and r["parsed"]["user_id"] is not None}
                      - users)
    counts = {
        "received": len(classified),
        "inserted": len(loaded),
        "duplicate": len(valid) - len(loaded),
        "rejected": sum(r["reason"] is not None for r in classified),
        "users_inferred": len(inferred),
    }
    return classified, loaded, inferred, counts
