"""Plain-Python reference of the change-feed merge: a literal fold, row by row."""

from __future__ import annotations

import pandas as pd

KINDS = {"create", "edit", "delete", "vote"}


def _nn(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def reference_rejects(comments: pd.DataFrame, updates: pd.DataFrame) -> dict:
    """update_id -> (comment_id, kind, reason) for every rejected update."""
    seen = {}
    for row in updates.to_dict("records"):
        seen.setdefault(row["update_id"], row)
    ids = set(comments["comment_id"].tolist())
    out, ok_creates, pending = {}, set(), []
    for uid, r in seen.items():
        cid, kind = _nn(r["comment_id"]), _nn(r["kind"])
        if cid is None:
            reason = "missing_comment_id"
        elif kind is None or kind not in KINDS:
            reason = "unknown_kind"
        elif kind == "edit" and _nn(r["body"]) is None:
            reason = "missing_body"
        elif kind == "vote" and _nn(r["votescore"]) is None:
            reason = "missing_votescore"
        elif kind == "create" and _nn(r["forum"]) is None:
            reason = "missing_forum"
        else:
            reason = None
            if kind == "create":
                ok_creates.add(cid)
            else:
                pending.append(uid)
        if reason:
            out[uid] = (cid, kind, reason)
    for uid in pending:
        r = seen[uid]
        if r["comment_id"] not in ids and r["comment_id"] not in ok_creates:
            out[uid] = (r["comment_id"], r["kind"], "unknown_comment")
    return out, seen


def reference_merge(comments: pd.DataFrame, updates: pd.DataFrame) -> dict:
    """comment_id -> row dict of the collection after the feed."""
    bad, seen = reference_rejects(comments, updates)
    state = {r["comment_id"]: dict(r) for r in comments.to_dict("records")}
    good = [r for uid, r in seen.items() if uid not in bad]
    good.sort(key=lambda r: (r["changed_at"], r["update_id"]))
    for r in good:
        cid, kind = r["comment_id"], r["kind"]
        if kind == "create":
            state[cid] = {"comment_id": cid, "forum": r["forum"], "author": _nn(r["author"]),
                          "parent_id": _nn(r["parent_id"]), "created_at": r["changed_at"],
                          "edited_at": None, "votescore": _nn(r["votescore"]), "body": _nn(r["body"])}
        elif cid not in state:
            continue
        elif kind == "edit":
            state[cid]["body"] = r["body"]
            state[cid]["edited_at"] = r["changed_at"]
        elif kind == "vote":
            state[cid]["votescore"] = r["votescore"]
        elif kind == "delete":
            del state[cid]
    return state
