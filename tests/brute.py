"""Plain-Python type-2 history, one run at a time, used to check the Spark operators."""

from __future__ import annotations

import hashlib


def _clean(rows, key):
    """Per key: the single distinct row, or None when the key has several (skipped)."""
    by_key = {}
    for r in rows:
        if r[key] is None:
            continue
        by_key.setdefault(r[key], set()).add(tuple(sorted(r.items())))
    return {k: (dict(next(iter(v))) if len(v) == 1 else None) for k, v in by_key.items()}


def apply_run(history, rows, key, run_ts, strategy="check", check_cols=(), updated_at=None, close_deleted=False):
    clean = _clean(rows, key)
    out = []
    open_by_key = {}
    for h in history:
        if h["dbt_valid_to"] is None:
            open_by_key[h[key]] = h
        else:
            out.append(h)
    for k, h in open_by_key.items():
        h = dict(h)
        if k not in clean:
            if close_deleted:
                h["dbt_valid_to"] = run_ts
            out.append(h)
            continue
        src = clean[k]
        if src is None:
            out.append(h)
            continue
        if strategy == "check":
            changed = any(h[c] != src[c] for c in check_cols)
            t = run_ts
        else:
            t = src[updated_at]
            changed = h["dbt_valid_from"] is not None and t is not None and t > h["dbt_valid_from"]
        if changed:
            h["dbt_valid_to"] = t
            out.append(h)
            out.append(_new(src, t))
        else:
            out.append(h)
    for k, src in clean.items():
        if k not in open_by_key and src is not None:
            t = run_ts if strategy == "check" else src[updated_at]
            out.append(_new(src, t))
    return out


def _new(src, t):
    return {**src, "dbt_updated_at": t, "dbt_valid_from": t, "dbt_valid_to": None}


def replay(rows_by_run, key, **spec):
    history = []
    for run_ts in sorted(rows_by_run):
        history = apply_run(history, rows_by_run[run_ts], key, run_ts, **spec)
    return history


def scd_id(key, t):
    text = "" if t is None else t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return hashlib.md5(f"{'' if key is None else key}|{text}".encode()).hexdigest()
