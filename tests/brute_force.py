"""Plain-Python replays of the scan rules, used as test oracles.

They walk every scan one by one in order, exactly as the rules read, with no
chunking, windows or joins, so they share no algorithm with the Spark jobs.
"""

from __future__ import annotations

import re

_INT = re.compile(r"[0-9]+\Z")
TECH = "Production Technician"


def parse_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if _INT.match(t) else None


def replay(scans, workplaces, employees, activities, order="time"):
    """Outcome, operator and extra facts of every distinct scan.

    ``scans``: iterable of dicts scan_id, ts, Z, ID (copies allowed);
    ``workplaces``: dicts WorkplaceID, CurrentScanerUser1..5;
    ``employees``: dicts EmpID, Title; ``activities``: dicts with the element key.
    Returns {scan_id: dict(outcome, operator, holder_after, emp_id, ...)}.
    """
    distinct = {}
    for s in scans:
        distinct.setdefault(s["scan_id"], s)
    key = (lambda s: (s["ts"], s["scan_id"])) if order == "time" else (lambda s: s["scan_id"])
    titles = {}
    for e in employees:
        titles.setdefault(e["EmpID"], e["Title"])
    slots = {}
    for w in workplaces:
        for n in range(1, 6):
            v = w[f"CurrentScanerUser{n}"]
            slots[(w["WorkplaceID"], n)] = None if v in (None, 0) else v
    counts = {}
    for a in activities:
        k = (a["WorkplaceNumber"], a["OrderName"], a["PositionName"], a["ElementNumber"])
        counts[k] = counts.get(k, 0) + 1
    out = {}
    for s in sorted(distinct.values(), key=key):
        z, i = s["Z"], s["ID"]
        r = {"outcome": None, "operator": None}
        out[s["scan_id"]] = r
        if not z or not i:
            r["outcome"] = "MISSING_PARAMS"
            continue
        zf, idf = z.split(":"), i.split(":")
        if len(zf) != 3 or len(idf) != 2:
            r["outcome"] = "BAD_FORMAT"
            continue
        wp = parse_int(idf[0])
        sc = int(idf[1]) if idf[1] in ("1", "2", "3", "4", "5") else None
        if wp is None or sc is None or (wp, sc) not in slots:
            r["outcome"] = "UNKNOWN_SLOT"
            continue
        slot = (wp, sc)
        holder = slots[slot]
        r["slot"] = slot
        if zf[0] == "E":
            emp = parse_int(zf[1])
            r["emp_id"] = emp
            if holder is None:
                title = titles.get(emp) if emp is not None else None
                if title is not None and title.startswith(TECH):
                    r["outcome"] = "LOGIN"
                    slots[slot] = emp
                else:
                    r["outcome"] = "LOGIN_DENIED"
            elif emp is None:
                r["outcome"] = "BAD_FORMAT"
            elif emp == holder:
                r["outcome"] = "LOGOUT"
                slots[slot] = None
            else:
                r["outcome"] = "OCCUPIED"
            r["holder_after"] = slots[slot]
            continue
        r["asof"] = holder
        if holder is None:
            r["outcome"] = "NOT_LOGGED_IN"
            continue
        num = parse_int(zf[2])
        if num is None or num > 2**31 - 1:
            r["outcome"] = "BAD_FORMAT"
            continue
        k = (wp, zf[0], zf[1], num)
        c = counts.get(k, 0)
        r["outcome"] = ["START", "FINISH"][c] if c < 2 else "ALREADY_FINISHED"
        if c < 2:
            r["operator"] = holder
            counts[k] = c + 1
    return out, slots
