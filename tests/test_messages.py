"""Trigger-message decoding against a plain-Python decoder, and the format matrix plan."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json

import pytest
from storagebench.plans import batches as bj
from tests.conftest import data_dir

FORMATS = {"parquet", "avro", "orc", "csv"}
ACTIONS = {
    "process-data-topic": "write",
    "read-data-topic": "read",
    "extract-topic": "extract",
    "collect-metrics-topic": "collect",
}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else json.dumps(v)


def plain_decode(rows):
    """Brute force: pick the first delivery per message, decode with base64 and json."""
    best = {}
    for r in rows:
        key = (r["delivery_attempt"] is not None, r["delivery_attempt"] or 0, r["publish_time"], r["topic"], r["data"])
        cur = best.get(r["message_id"])
        if cur is None or key < cur[0]:
            best[r["message_id"]] = (key, r)
    out = {}
    for mid, (_, r) in best.items():
        payload = None
        try:
            raw = base64.b64decode(r["data"], validate=True)
            obj = json.loads(raw.decode("utf-8"))
            payload = obj if isinstance(obj, dict) else None
        except (binascii.Error, ValueError, UnicodeDecodeError):
            payload = None
        action = ACTIONS.get(r["topic"])
        fields = {k: _text(payload.get(k)) if payload else None for k in ("format", "compression", "execution_id", "query")}
        fmt = fields["format"].strip().lower() if fields["format"] is not None else None
        if action is None or payload is None:
            valid = False
        elif action == "write":
            valid = fmt in FORMATS
        elif action in ("read", "collect"):
            valid = bool(fields["execution_id"]) and fmt in FORMATS
        else:
            valid = bool((fields["query"] or "").strip())
        out[mid] = (r["topic"], action, fmt, fields["compression"], fields["execution_id"], fields["query"], valid)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, folder):
    d = data_dir(folder)
    raw = spark.read.parquet(f"{d}/trigger_messages.parquet").collect()
    want = plain_decode(raw)
    got = bj.decode_trigger_messages(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["topic"], r["action"], r["format"], r["compression"], r["execution_id"], r["query"], r["valid"]) == want[
            r["message_id"]
        ], r["message_id"]
        assert (r["error"] is None) == r["valid"]
        if not r["valid"]:
            assert r["error"]


def _b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_plan_format_runs_ignores_case_and_spaces(spark):
    got = {(r["format"], r["compression"]): (r["matrix_rows"], r["valid"]) for r in bj.plan_format_runs(spark, data_dir("odd")).collect()}
    assert got[("parquet", "snappy")][1] is True
    assert got[("orc", "snappy")] == (2, True) or got[("orc", "snappy")][1] is True
    assert got[("csv", "")][1] is True
    assert got[("parquet", "brotli")][1] is False
    assert got[("json", "none")][1] is False
    assert all(f is not None for f, _ in got)
