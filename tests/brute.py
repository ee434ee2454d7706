"""Plain-Python statements of the rules, used as oracles on small inputs."""

from __future__ import annotations

import json

JSON_WS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(name)


def event_reason(payload: bytes | None):
    """(reason, eoi_id, time) for one payload, by the strict rules, with Python's json."""
    if payload is None or len(payload.decode("utf-8", "replace").strip(JSON_WS)) == 0:
        return "empty", None, None
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None, None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", None, None
    if not isinstance(doc, dict):
        return "not_json", None, None
    eoi = doc.get("eoiId")
    if not isinstance(eoi, str):
        return "bad_eoi_id", None, None
    t = doc.get("time")
    if isinstance(t, bool) or not isinstance(t, int) or not (-(2**63) <= t < 2**63):
        return "bad_time", None, None
    return None, eoi, t


def watermarks(arrivals, pane_ms):
    """Watermarks before and after each (seq, time) arrival of one shard, from the closed form.

    With c(i) the panes begun from the first time to the largest of arrivals 1..i, the watermark after
    arrival i is first time + (i + min over j <= i of (c(j) - j) - 2) panes; before the first it is None.
    """
    first = arrivals[0][1] if arrivals else 0
    begun = [(max(t for _, t in arrivals[:i]) - first) // pane_ms + 1 for i in range(1, len(arrivals) + 1)]
    after = [
        first + (i + min(c - j for j, c in enumerate(begun[:i], 1)) - 2) * pane_ms for i in range(1, len(arrivals) + 1)
    ]
    return [(seq, t, *marks) for (seq, t), marks in zip(arrivals, zip([None, *after], after))]


def pane_end(t, pane_ms):
    return t - (t % pane_ms) + pane_ms


def first_run(times, n, d):
    """Smallest i with times[i+n-1] - times[i] <= d, as (i, start, end), or None."""
    for i in range(0, len(times) - n + 1):
        if times[i + n - 1] - times[i] <= d:
            return i, times[i], times[i + n - 1]
    return None


def ladder_breach_start(times, levels):
    """Breaches of one rule's first episode, every level anchored at the breach start.

    ``levels`` is [(level, count, duration)] sorted by level. Returns {(level, count, start, end)}.
    """
    times = sorted(times)
    lv0 = levels[0]
    found = first_run(times, lv0[1], lv0[2])
    if found is None:
        return set()
    i, start, end0 = found
    fired = [(0, lv0[1], start, end0, end0)]
    for level, n, d in levels[1:]:
        j = i + n - 1
        if j < len(times) and times[j] - start <= d:
            fired.append((level, n, start, times[j], max(times[j], end0)))
    keep = set()
    for level, n, s, e, fire in fired:
        if all(not (lv > level and f < fire) for lv, _, _, _, f in fired):
            keep.add((level, n, s, e))
    return keep


def ladder_oldest_event(times, levels, pane_ms):
    """Breaches of one rule's first episode when panes are evaluated as they close.

    Up to the end of the opening pane, higher levels are measured from the oldest event kept; later, from the
    breach start. ``levels`` and the result are as for ``ladder_breach_start``.
    """
    times = sorted(times)
    _, n0, d0 = levels[0]
    run = first_run(times, n0, d0)
    if run is None:
        return set()
    _, start, end = run
    opening = pane_end(end, pane_ms)
    earlier = [pane_end(t, pane_ms) for t in times if pane_end(t, pane_ms) < opening]
    kept = [t for t in times if not earlier or t >= max(earlier) - d0]

    def reached(since, count, duration):
        counted = [t for t in times if t >= since]
        return counted[count - 1] if len(counted) >= count and counted[count - 1] - since <= duration else None

    out, top = {(0, n0, start, end)}, 0
    for level, count, duration in levels[1:]:
        last = reached(kept[0], count, duration)
        if last is not None and last < opening:
            out.add((level, count, kept[0], last))
            top = level
    following = [pane_end(t, pane_ms) for t in times if t >= opening]
    later = []
    for level, count, duration in levels[1:]:
        last = reached(start, count, duration)
        if following and level > top and last is not None:
            later.append((level, max(min(following), pane_end(last, pane_ms)), (level, count, start, last)))
    return out | {row for level, pane, row in later if not any(lv > level and p < pane for lv, p, _ in later)}


def episodes_breach_start(times, levels, ttl):
    """All episodes of one rule when each closes ``ttl`` after its latest breach end so far."""
    out = []
    cut = None
    episode = 1
    while True:
        rest = sorted(t for t in times if cut is None or t >= cut)
        ladder = ladder_breach_start(rest, levels)
        if not ladder:
            return out
        cut = None
        first_end = next(end for level, *_, end in ladder if level == 0)
        for breach in sorted(ladder, key=lambda b: (max(b[3], first_end), b[0])):
            if cut is not None and breach[3] >= cut:
                break  # the episode had closed before this level was reached
            out.append((episode, *breach))
            cut = max(cut or 0, breach[3] + ttl)
        episode += 1
