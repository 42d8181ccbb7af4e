"""Plain-Python statements of the landed-file parsing rules, row by row.

They serve as independent expectations for the Spark jobs on small inputs.
"""

from __future__ import annotations

import json
import re

WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
NUMBER_FIELDS = ["order_id", "customer_id", "product_id", "quantity"]


def split_csv(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            closed = False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                fields.append("".join(buf))
                i = j
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append("")
            return fields


def classify(rows: list[tuple[str, int, str]]) -> dict:
    """Map (file, line_no) -> ("kept", parsed dict) | ("quarantined", None) | ("blank", None)."""
    headers = {}
    for f, no, line in rows:
        if no == 1:
            text = line[:-1] if line.endswith("\r") else line
            headers[f] = [h.strip() for h in split_csv(text)]
    out = {}
    for f, no, line in rows:
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            out[(f, no)] = ("blank", None)
            continue
        head = headers.get(f)
        fields = split_csv(text)
        if head is None or len(fields) != len(head):
            out[(f, no)] = ("quarantined", None)
            continue
        rec = dict(zip(head, fields))
        ok = True
        parsed = {}
        for c in NUMBER_FIELDS:
            v = rec.get(c, "")
            if v == "":
                parsed[c] = None
            elif WHOLE.fullmatch(v) and -2**63 <= int(v) < 2**63:
                parsed[c] = int(v)
            else:
                ok = False
        v = rec.get("price", "")
        if v == "":
            parsed["price"] = None
        elif DECIMAL.fullmatch(v):
            parsed["price"] = float(v)
        else:
            ok = False
        d = rec.get("order_date", "").strip()
        parsed["order_date"] = d or None
        ch = rec.get("channel", "").strip()
        parsed["channel"] = ch or None
        out[(f, no)] = ("kept", parsed) if ok else ("quarantined", None)
    return out


def decode_payload(status: int, body: str):
    """The records of a payload, or None when it yields none."""
    if status != 200:
        return None
    try:
        value = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    out = []
    for o in value:
        if not isinstance(o, dict):
            return None
        addr = o.get("address") if isinstance(o.get("address"), dict) else {}
        geo = addr.get("geo") if isinstance(addr.get("geo"), dict) else {}
        rid = o.get("id")
        out.append({"id": int(rid) if isinstance(rid, str) and WHOLE.fullmatch(rid) else None,
                    "name": o.get("name"), "username": o.get("username"),
                    "email": o.get("email"), "lat": geo.get("lat"), "lng": geo.get("lng")})
    return out


def parse_day(text):
    """The day named by order-date text (M/d/yyyy or yyyy-MM-dd), else None."""
    import datetime as dt
    t = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        month, day, year = map(int, m.groups())
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        year, month, day = map(int, m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None
