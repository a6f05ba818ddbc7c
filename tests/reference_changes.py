"""A direct, row-by-row Python reading of the change-capture and routing rules, for tests.

Rules are replayed literally: for every change, all rule records with ts_ms at
or before its commit time are applied in seq order.  It is slow and simple on
purpose, so it shares no logic with the Spark jobs.
"""

from __future__ import annotations

import decimal
import json
import os
import re

import pyarrow.parquet as pq

OPS = {"c": "insert", "u": "update", "d": "delete", "r": "read"}
FIELDS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
VALID = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _load(path):
    return json.loads(path, parse_float=decimal.Decimal)


def envelopes(tables_dir, table="db_changes", database=None):
    rows = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
    out = {}
    for r in rows:
        if r["value"] is None:
            continue
        parts = r["topic"].split(".")
        db = parts[1] if len(parts) > 1 else None
        if database is not None and db != database:
            continue
        doc = _load(r["value"])
        op = doc.get("op")
        before, after = doc.get("before"), doc.get("after")
        rid = None
        for img in (after, before):
            if isinstance(img, dict) and img.get("id") is not None:
                rid = int(img["id"])
                break
        out[r["seq"]] = dict(seq=r["seq"], database=db, table_name=parts[2] if len(parts) > 2 else None,
                             type=OPS.get(op, op.lower() if isinstance(op, str) else None),
                             commit_ms=doc.get("ts_ms"), before=before or {}, after=after or {},
                             row_id=rid)
    return [out[k] for k in sorted(out)]


def _rule(img):
    if not isinstance(img, dict):
        return None
    norm = {k.replace("_", "").lower(): v for k, v in img.items()}
    rule = {}
    for f in FIELDS:
        v = norm.get(f.replace("_", ""))
        rule[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v)).strip()
    return rule


def _defaults(rule):
    rule = dict(rule)
    rule["sink_pk"] = rule["sink_pk"] if rule["sink_pk"] is not None else "id"
    rule["sink_extend"] = rule["sink_extend"] if rule["sink_extend"] is not None else ""
    return rule


def rule_records(tables_dir):
    recs = []
    for e in envelopes(tables_dir, "rule_changes"):
        recs.append(dict(seq=e["seq"], type=e["type"], commit_ms=e["commit_ms"],
                         before=_rule(e["before"]) if e["before"] else None,
                         after=_rule(e["after"]) if e["after"] else None))
    return recs


def replay(records, until_ms=None):
    state = {}
    for r in sorted(records, key=lambda x: x["seq"]):
        if until_ms is not None and r["commit_ms"] > until_ms:
            continue
        if r["type"] in ("update", "delete") and r["before"]:
            state.pop((r["before"]["source_table"], r["before"]["operate_type"]), None)
        if r["type"] in ("read", "insert", "update") and r["after"]:
            state[(r["after"]["source_table"], r["after"]["operate_type"])] = (r["seq"], _defaults(r["after"]))
    return state


def route(tables_dir):
    records = rule_records(tables_dir)
    out = []
    for e in envelopes(tables_dir, database="shop"):
        if e["type"] == "delete":
            continue
        hit = replay(records, e["commit_ms"]).get((e["table_name"], e["type"]))
        row = dict(seq=e["seq"], table_name=e["table_name"], type=e["type"], rule_version=None,
                   sink_type=None, sink_table=None, output="unrouted", reason="no_rule", row=None, pk=None)
        if hit:
            version, rule = hit
            names = [c.strip() for c in rule["sink_columns"].split(",")]
            pruned = {k: v for k, v in e["after"].items() if k in names}
            row.update(rule_version=version, sink_type=rule["sink_type"], sink_table=rule["sink_table"],
                       row=pruned)
            if rule["sink_type"] == "kafka":
                row.update(output="fact", reason=None)
            elif rule["sink_type"] != "hbase":
                row.update(reason="unsupported_sink")
            elif not VALID.match(rule["sink_table"] or ""):
                row.update(reason="bad_table")
            elif rule["sink_pk"] not in names:
                row.update(reason="bad_key")
            else:
                v = e["after"].get(rule["sink_pk"])
                row.update(output="dimension", reason=None,
                           pk=None if v is None else (v if isinstance(v, str) else json.dumps(v, default=str)))
        out.append(row)
    return out


def canon(obj):
    """JSON text of an object with null members dropped and numbers as exact decimals."""
    def strip(v):
        if isinstance(v, dict):
            return {k: strip(x) for k, x in v.items() if x is not None}
        if isinstance(v, list):
            return [strip(x) for x in v]
        if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
            return decimal.Decimal(v)
        return v
    return json.dumps(strip(obj), sort_keys=True, default=lambda d: format(d.normalize(), "f"))
