"""Brute-force Python versions of the catalogue rules, used as test oracles.

They replay the rules row by row on data collected from small tables: sequential dictionary
assignment in crawl order, plain ``json`` parsing with duplicate keys kept in order.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo", "duration_ms", "time_signature"]
INT_FEATURES = {"key", "mode", "duration_ms", "time_signature"}


def _no_constant(name):
    raise ValueError(name)


def parse_pairs(text):
    """Members of a JSON object as an ordered list of (key, value), or None when not an object."""
    if text is None:
        return None
    try:
        value = json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constant)
    except ValueError:
        return None
    if isinstance(value, tuple) and value[0] == "obj":
        return value[1]
    return None


def root_problem(text):
    try:
        value = json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constant)
    except (ValueError, TypeError):
        return "not_json"
    if isinstance(value, tuple) and value[0] == "obj":
        return None
    return "not_object"


def plain(v):
    """A parsed JSON value with object markers turned back into dicts (later keys win)."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "obj":
        return {k: plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def writes(root, until=None):
    """Crawl writes in crawl order: (order key, track_id, title, page row)."""
    ranks = {p["playlist_id"]: p["list_rank"] for p in rows(root, "playlists")}
    out = []
    seen = set()
    for p in rows(root, "playlist_pages"):
        key = (p["playlist_id"], p["page"], p["fetched_at"])
        if key in seen:
            continue
        seen.add(key)
        if p["playlist_id"] not in ranks or p["http_status"] != 200:
            continue
        if until is not None and p["fetched_at"] >= until:
            continue
        pairs = parse_pairs(p["body"])
        if pairs is None:
            continue
        doc = plain(("obj", pairs))
        items = doc.get("items")
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            track = it.get("track") if isinstance(it, dict) else None
            if not isinstance(track, dict) or track.get("id") is None:
                continue
            order = (p["fetched_at"], ranks[p["playlist_id"]], p["page"], pos)
            out.append((order, track["id"], track.get("name"), p))
    out.sort(key=lambda w: w[0])
    return out


def latest_titles(root, until=None):
    cat = {}
    for _, tid, title, _ in writes(root, until):
        cat[tid] = title
    return cat


def stored_catalogue(root):
    cat = {}
    for d in sorted(rows(root, "catalog_docs"), key=lambda r: r["saved_at"]):
        for k, v in parse_pairs(d["body"]) or []:
            cat[k] = v
    return cat


def ingest(root, ds):
    d = datetime.strptime(ds, "%Y%m%d").replace(tzinfo=timezone.utc) + timedelta(days=1)
    cat = stored_catalogue(root)
    cat.update(latest_titles(root, until=d))
    return cat


def latest_docs(root, ds):
    docs = [r for r in rows(root, "feature_docs") if r["ds"] == ds]
    if not docs:
        return []
    best = max(r["run_id"] for r in docs)
    return [r for r in docs if r["run_id"] == best]


def flat_rows(root, ds):
    """(entry_key, id, features dict) for every non-null payload of the latest run of ds."""
    out = []
    for d in latest_docs(root, ds):
        pairs = parse_pairs(d["body"])
        if pairs is None:
            continue
        entries = {}
        for k, v in pairs:
            entries[k] = v
        for k, v in entries.items():
            if v is None:
                continue
            payload = plain(v)
            if not isinstance(payload, dict):
                payload = {}
            pid = payload["id"] if "id" in payload else k
            feats = {}
            for f in FEATURES:
                x = payload.get(f)
                if isinstance(x, bool) or not isinstance(x, (int, float)):
                    x = None
                elif f in INT_FEATURES:
                    x = x if isinstance(x, int) else None
                else:
                    x = float(x)
                feats[f] = x
            out.append((k, pid, feats))
    return out


def walk_forest(nodes, values):
    """Soft-vote class totals for one feature dict, trees in tree_id order."""
    trees = {}
    for n in nodes:
        trees.setdefault(n["tree_id"], {})[n["node_id"]] = n
    totals = [0.0] * 10
    for t in sorted(trees):
        node = trees[t][0]
        while node["class_weights"] is None:
            go_left = float(values[node["feature"]]) <= node["threshold"]
            node = trees[t][node["left_id"] if go_left else node["right_id"]]
        s = sum(node["class_weights"])
        totals = [a + w / s for a, w in zip(totals, node["class_weights"])]
    return totals


def argmax(totals, tol=1e-9):
    best = max(totals)
    return next(i for i, t in enumerate(totals) if t >= best - tol)
