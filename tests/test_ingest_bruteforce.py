"""The ingest jobs against a plain-Python version of their rules, run over
the small landed documents."""

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from compare import normalized
from table_folders import data_dir
from fieldline import jobs

KEYS = ["entry_id", "created_at", *[f"field{n}" for n in range(1, 9)], "latitude", "longitude", "elevation", "status"]
TYPES = {**{f"field{n}": (18, 6) for n in range(1, 9)}, "latitude": (10, 8), "longitude": (11, 8), "elevation": (10, 2)}
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INSTANT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _load(body):
    return json.loads(body, parse_int=str, parse_float=str, parse_constant=str)


def scan(docs):
    out = []
    for d in docs:
        body = d["body"]
        if d["http_status"] != 200 or body is None or body.strip() == "":
            continue
        if d["kind"] == "last" and body.strip() == "null":
            continue
        try:
            doc = _load(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if d["kind"] == "last":
            entries = [doc]
        else:
            entries = doc.get("feeds")
            if not isinstance(entries, list):
                continue
        for pos, e in enumerate(entries):
            e = e if isinstance(e, dict) else {}
            out.append((d["doc_id"], pos, d["channel_id"], d["kind"], d["polled_at"], *[_text(e.get(k)) for k in KEYS]))
    return out


def number(s, p, scale):
    if s is None or not DECIMAL.match(s):
        return None, False
    try:
        v = Decimal(s.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= Decimal(10) ** (p - scale):
        return None, True
    return v, False


def instant(s):
    if s is None or not INSTANT.match(s):
        return None
    text = s.replace("Z", "+00:00")
    if re.search(r"[+-][0-9]{4}$", text):
        text = text[:-2] + ":" + text[-2:]
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def integer(s):
    return int(s.strip()) if s is not None and re.match(r"^\s*[+-]?[0-9]+\s*$", s) else None


def typed(row):
    doc_id, pos, channel_id, kind, polled_at, *vals = row
    v = dict(zip(KEYS, vals))
    out = {"doc_id": doc_id, "pos": pos, "channel_id": channel_id, "kind": kind, "polled_at": polled_at,
           "entry_id": integer(v["entry_id"]), "created_at": instant(v["created_at"]), "status": v["status"], "_over": False}
    for k, (p, s) in TYPES.items():
        out[k], over = number(v[k], p, s)
        out["_over"] = out["_over"] or over
    return out


def reason(t, known):
    if t["entry_id"] is None:
        return "missing_entry_id"
    if t["created_at"] is None:
        return "bad_created_at"
    if t["channel_id"] not in known:
        return "unknown_channel"
    if t["_over"]:
        return "overflow"
    if t["status"] is not None and len(t["status"]) > 50:
        return "status_too_long"
    return None


def _inputs(scale="sf0.001"):
    folder = data_dir(scale)
    docs = pq.read_table(f"{folder}/feed_docs.parquet").to_pylist()
    for d in docs:
        d["polled_at"] = d["polled_at"].astimezone(timezone.utc).replace(tzinfo=None)
    return folder, docs


SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_feed_scan_matches_plain_python(spark, scale):
    folder, docs = _inputs(scale)
    got = normalized(jobs.feed_scan(spark, folder).collect())
    assert got == normalized(scan(docs))


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_and_appends_match_plain_python(spark, scale):
    folder, docs = _inputs(scale)
    known = {r.channel_id for r in jobs.upsert_channels(spark, folder).select("channel_id").collect()}
    rows = [typed(r) for r in scan(docs) if r[3] == "feed"]
    want_rejects = [(t["doc_id"], t["pos"], t["channel_id"], t["entry_id"], reason(t, known)) for t in rows if reason(t, known)]
    assert normalized(jobs.reject_readings(spark, folder).collect()) == normalized(want_rejects)

    stored = {(r["channel_id"], r["entry_id"]) for r in pq.read_table(f"{folder}/readings.parquet", columns=["channel_id", "entry_id"]).to_pylist()}
    first = {}
    for t in sorted((t for t in rows if reason(t, known) is None), key=lambda t: (t["polled_at"], t["doc_id"], t["pos"])):
        first.setdefault((t["channel_id"], t["entry_id"]), t)
    cols = ["channel_id", "entry_id", "created_at", *[f"field{n}" for n in range(1, 9)], "latitude", "longitude", "elevation", "status"]
    want = [tuple(t[c] for c in cols) for k, t in first.items() if k not in stored]
    got = jobs.append_readings(spark, folder).select(*cols).collect()
    assert normalized(got) == normalized(want)


LABELS = [f"field{n}" for n in range(1, 9)]


def channel_info(docs):
    out = []
    for d in docs:
        body = d["body"]
        if d["http_status"] != 200 or body is None:
            continue
        try:
            doc = _load(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        lat, _ = number(_text(doc.get("latitude")), 10, 8)
        lon, _ = number(_text(doc.get("longitude")), 11, 8)
        out.append({
            "doc_id": d["doc_id"], "channel_id": d["channel_id"], "polled_at": d["polled_at"],
            "channel_name": _text(doc.get("name")), "description": _text(doc.get("description")),
            "latitude": lat, "longitude": lon, **{f"{k}_name": _text(doc.get(k)) for k in LABELS},
            "last_entry_id": integer(_text(doc.get("last_entry_id"))),
        })
    return out


def _channel_inputs(scale):
    folder = data_dir(scale)
    docs = pq.read_table(f"{folder}/channel_docs.parquet").to_pylist()
    for d in docs:
        d["polled_at"] = d["polled_at"].astimezone(timezone.utc).replace(tzinfo=None)
    return folder, docs


@pytest.mark.parametrize("scale", SCALES)
def test_channel_documents_match_plain_python(spark, scale):
    folder, docs = _channel_inputs(scale)
    info = channel_info(docs)
    cols = list(info[0].keys())
    assert normalized(jobs.channel_info_scan(spark, folder).select(*cols).collect()) == normalized(
        [tuple(r[c] for c in cols) for r in info]
    )

    registry = {r["channel_id"]: r for r in pq.read_table(f"{folder}/channels.parquet").to_pylist()}
    latest = {}
    for r in sorted(info, key=lambda r: (r["polled_at"], r["doc_id"])):
        if r["channel_name"] is not None and len(r["channel_name"]) <= 255:
            latest[r["channel_id"]] = r
    described = ["channel_name", "description", "latitude", "longitude", *[f"{k}_name" for k in LABELS]]
    want = []
    for cid in set(registry) | set(latest):
        old, new = registry.get(cid), latest.get(cid)
        src = new if new is not None else old
        active = old["is_active"] if old is not None else True
        want.append((cid, *[src[c] for c in described], active))
    got = jobs.upsert_channels(spark, folder).select("channel_id", *described, "is_active").collect()
    assert normalized(got) == normalized(want)

    stored = {}
    for r in pq.read_table(f"{folder}/readings.parquet", columns=["channel_id", "entry_id"]).to_pylist():
        stored[r["channel_id"]] = max(stored.get(r["channel_id"], r["entry_id"]), r["entry_id"])
    reported = {}
    for r in sorted(info, key=lambda r: (r["polled_at"], r["doc_id"])):
        reported[r["channel_id"]] = r["last_entry_id"]
    changed = [(c, v, stored.get(c)) for c, v in reported.items() if v != stored.get(c)]
    assert normalized(jobs.changed_channels(spark, folder).collect()) == normalized(changed)


TYPED = ["doc_id", "pos", "channel_id", "kind", "polled_at", "entry_id", "created_at", *[f"field{n}" for n in range(1, 9)],
         "latitude", "longitude", "elevation", "status"]


@pytest.mark.parametrize("scale", SCALES)
def test_parse_readings_matches_plain_python(spark, scale):
    folder, docs = _inputs(scale)
    want = [tuple(typed(r)[c] for c in TYPED) for r in scan(docs)]
    assert normalized(jobs.parse_readings(spark, folder).select(*TYPED).collect()) == normalized(want)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_overlap_matches_plain_python(spark, scale):
    folder, docs = _inputs(scale)
    known = {r.channel_id for r in jobs.upsert_channels(spark, folder).select("channel_id").collect()}
    valid = [t for t in (typed(r) for r in scan(docs) if r[3] == "feed") if reason(t, known) is None]
    compared = ["created_at", *[f"field{n}" for n in range(1, 9)], "latitude", "longitude", "elevation", "status"]
    stored = {}
    for r in pq.read_table(f"{folder}/readings.parquet").to_pylist():
        r["created_at"] = r["created_at"].astimezone(timezone.utc).replace(tzinfo=None)
        stored[(r["channel_id"], r["entry_id"])] = r
    first = {}
    for t in sorted(valid, key=lambda t: (t["polled_at"], t["doc_id"], t["pos"])):
        first.setdefault((t["channel_id"], t["entry_id"]), t)
    per = {}
    for t in valid:
        key = (t["channel_id"], t["entry_id"])
        ref = stored.get(key, first[key])
        p = per.setdefault(t["channel_id"], {"n": 0, "ids": set(), "stored": set(), "conflicting": 0})
        p["n"] += 1
        p["ids"].add(t["entry_id"])
        if key in stored:
            p["stored"].add(t["entry_id"])
        if any(t[c] != ref[c] for c in compared):
            p["conflicting"] += 1
    want = [(c, p["n"], len(p["ids"]), len(p["stored"]), len(p["ids"]) - len(p["stored"]), p["conflicting"]) for c, p in per.items()]
    assert normalized(jobs.feed_overlap(spark, folder).collect()) == normalized(want)
