"""A plain-Python statement of the extraction and selection rules.

The tests run each Spark job and compare it with this model on small
inputs.  It is written for clarity, row by row, and is never used by the
library itself.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import zlib

FIRST = 20130523
PREV = "org.vendor.appSessions.previous"
CUR = "org.vendor.appSessions.current"
ADDONS = "org.vendor.addons.active"
SYSINFO = "org.vendor.sysinfo.sysinfo"
GAI = "engineAppInfo"


class Invalid(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def loads(text):
    if text is None:
        raise Invalid("null payload")
    try:
        return json.loads(text, object_pairs_hook=_no_dupes)
    except ValueError as exc:
        raise Invalid(str(exc)) from exc


def canon(v) -> str:
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def max_num(as_of: str) -> int:
    d = dt.date.fromisoformat(as_of) + dt.timedelta(days=2)
    return d.year * 10000 + d.month * 100 + d.day


def date_code(s, as_of):
    if s is None or len(s) != 10 or s[4] != "-" or s[7] != "-":
        return -1
    p = s.split("-")
    joined = p[0] + p[1] + p[2]
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", joined):
        raise Invalid("date not numeric")
    i = int(joined)
    hi = max_num(as_of)
    if FIRST <= i <= hi:
        try:
            dt.date(i // 10000, i // 100 % 100, i % 100)
            return i
        except ValueError:
            return None
    if i < FIRST:
        return 0
    if i > hi:
        return 99999
    return None


def code_of(day: dt.date, as_of) -> int:
    return date_code(day.isoformat(), as_of)


def truthy(v) -> bool:
    return bool(v)


def ping(doc, field, as_of):
    v = doc.get(field)
    if v is None:
        return -1
    if not isinstance(v, str):
        raise Invalid("ping not a string")
    return date_code(v, as_of)


def text_of(v):
    if v is None:
        return "None"
    if v is True:
        return "True"
    if v is False:
        return "False"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return canon(v)
    return canon(v)


def app_text(v):
    return text_of(v) if v else "UA"


def lenient_int(v):
    if not v:
        return 0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, str):
        if re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
            return int(v)
        raise Invalid("not an integer")
    if isinstance(v, (int, float)):
        return int(v)
    raise Invalid("not an integer")


def version_of(doc):
    v = doc.get("version") if isinstance(doc, dict) else None
    if isinstance(v, bool) or v is None:
        if v is None:
            raise Invalid("no version")
        return int(v)
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    raise Invalid("bad version")


def flat_row(id_, text, as_of):
    try:
        doc = loads(text)
        if not isinstance(doc, dict):
            raise Invalid("not an object")
        ver = version_of(doc)
        if ver == 2:
            sec = (doc.get("data") or {}).get("last") if isinstance(doc.get("data"), dict) else None
            gai = doc.get(GAI)
        elif ver == 3:
            env = doc.get("environments")
            sec = env.get("current") if isinstance(env, dict) else None
            gai = sec.get(GAI) if isinstance(sec, dict) else None
        else:
            raise Invalid("version")
        if not isinstance(sec, dict):
            raise Invalid("section")
        last, this = ping(doc, "lastPingDate", as_of), ping(doc, "thisPingDate", as_of)
        if gai is not None and not isinstance(gai, dict):
            raise Invalid("gai")
        gai = gai or {}
        ads = sec.get(ADDONS)
        if not isinstance(ads, dict):
            raise Invalid("addons")
        addons = []
        for k, v in ads.items():
            if k == "_v":
                continue
            if not isinstance(v, dict):
                raise Invalid("addon entry")
            m = {f: text_of(x) for f, x in v.items()}
            m["name"] = k
            addons.append(m)
        si = sec.get(SYSINFO)
        if not si:
            si = {}
        if not isinstance(si, dict):
            raise Invalid("sysinfo")
        cpus, mem = lenient_int(si.get("cpuCount")), lenient_int(si.get("memoryMB"))
        arch = text_of(si.get("architecture")) if si.get("architecture") else "UA"
        app = [app_text(gai.get(f)) for f in ("version", "updateChannel", "os", "xpcomabi")]
        return dict(id=id_, valid=True, version=ver, last=last, this=this, app_version=app[0], channel=app[1],
                    os=app[2], xpcomabi=app[3], addons=addons, cpus=cpus, memory_in_mb=mem, arch=arch, data=text)
    except Invalid:
        return dict(id=id_, valid=False, version=0, last=0, this=0, app_version="0", channel="0", os="0",
                    xpcomabi="0", addons=[], cpus=0, memory_in_mb=0, arch="0", data=text)


def _window(days, bound, as_of):
    out = []
    for k, v in days.items():
        code = date_code(k, as_of)
        if code == -1:
            continue
        if not isinstance(v, dict):
            raise Invalid("day value")
        if not truthy(v.get(PREV)):
            continue
        if code is not None and code >= bound:
            out.append((code, k))
    return sorted(out)


def chain_row(id_, text, start_date, as_of, lookback=180):
    bound = code_of(dt.date.fromisoformat(start_date) - dt.timedelta(days=lookback), as_of)
    bad = dict(id=id_, valid=False, version=0, last=0, this=0, app_version="0", channel="0", os="0",
               xpcomabi="0", platform_build_id="0", app_build_id="0", checksum="", checksum_all="",
               chosen_date="", ndays=0, ndays_with_session_data=0, country="U/A")
    try:
        doc = loads(text)
        ver = version_of(doc)
        if ver != 2:
            return bad
        data = doc.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("last"), dict):
            raise Invalid("section")
        gai = doc.get(GAI)
        if not isinstance(gai, dict):
            raise Invalid("gai")
        days = data.get("days")
        if not isinstance(days, dict):
            raise Invalid("days")
        last, this = ping(doc, "lastPingDate", as_of), ping(doc, "thisPingDate", as_of)
        win = _window(days, bound, as_of)
        if win:
            first = win[0][1]
            checksum = hashlib.sha1((first + canon(days[first])).encode()).hexdigest()
            tokens = "".join("0x%xL" % (zlib.crc32((k + canon(days[k])).encode()) & 0xFFFFFFFF)
                             for _, k in win[1:])
            chain, chosen = checksum + tokens, first
        else:
            checksum = chain = chosen = ""
        app = [app_text(gai.get(f)) for f in ("version", "updateChannel", "os", "xpcomabi",
                                              "platformBuildID", "appBuildID")]
        country = doc.get("geoCountry")
        return dict(id=id_, valid=True, version=2, last=last, this=this, app_version=app[0], channel=app[1],
                    os=app[2], xpcomabi=app[3], platform_build_id=app[4], app_build_id=app[5],
                    checksum=checksum, checksum_all=chain, chosen_date=chosen, ndays=len(days),
                    ndays_with_session_data=len(win), country=None if country is None else text_of(country))
    except Invalid:
        return bad


def dedup_row(id_, text, start_date, as_of):
    c = chain_row_lenient_gai(id_, text, start_date, as_of)
    return c


def chain_row_lenient_gai(id_, text, start_date, as_of, lookback=180):
    """Dedup metadata: like the chain profile, but app info may be missing."""
    bound = code_of(dt.date.fromisoformat(start_date) - dt.timedelta(days=lookback), as_of)
    bad = dict(id=id_, valid=False, version=0, last=0, this=0, app_version="0", channel="0", os="0",
               xpcomabi="0", checksum="", chosen_date="", ndays=0, val=text)
    try:
        doc = loads(text)
        ver = version_of(doc)
        if ver != 2:
            return bad
        data = doc.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("last"), dict):
            raise Invalid("section")
        gai = doc.get(GAI)
        if gai is not None and not isinstance(gai, dict):
            raise Invalid("gai")
        gai = gai or {}
        days = data.get("days")
        if not isinstance(days, dict):
            raise Invalid("days")
        last, this = ping(doc, "lastPingDate", as_of), ping(doc, "thisPingDate", as_of)
        win = _window(days, bound, as_of)
        if win:
            first = win[0][1]
            checksum = hashlib.sha1((first + canon(days[first])).encode()).hexdigest()
        else:
            first = checksum = ""
        app = [app_text(gai.get(f)) for f in ("version", "updateChannel", "os", "xpcomabi")]
        return dict(id=id_, valid=True, version=2, last=last, this=this, app_version=app[0], channel=app[1],
                    os=app[2], xpcomabi=app[3], checksum=checksum, chosen_date=first, ndays=len(days), val=text)
    except Invalid:
        return bad


def session_figure(v):
    if v is None or v == "":
        return -1
    if isinstance(v, bool):
        raise Invalid("figure")
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    raise Invalid("figure")


def hash_rows(id_, text):
    try:
        doc = loads(text)
        if version_of(doc) != 2:
            return []
        data = doc.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("last"), dict):
            raise Invalid("section")
        days = data.get("days")
        if not isinstance(days, dict):
            raise Invalid("days")
        fps = []
        for k, v in days.items():
            if not isinstance(v, dict):
                raise Invalid("day value")
            s = v.get(PREV)
            if s:
                fps.append(hashlib.md5((k + canon(s)).encode()).hexdigest())
        if not fps:
            return []
        gai = doc.get(GAI)
        if not isinstance(gai, dict):
            raise Invalid("gai")
        cur = data["last"].get(CUR)
        if not cur:
            figs = [-1] * 6
        elif not isinstance(cur, dict):
            raise Invalid("current")
        else:
            figs = [session_figure(cur.get(f)) for f in
                    ("startDay", "activeTicks", "totalTime", "main", "firstPaint", "sessionRestored")]
        app = [app_text(gai.get(f)) for f in ("version", "updateChannel", "os", "xpcomabi",
                                              "platformBuildID", "appBuildID")]

        def raw(f):
            x = doc.get(f)
            return None if x is None else (x if isinstance(x, str) else canon(x))

        country = doc.get("geoCountry")
        base = dict(id=id_, valid=True, version=2, lastping=raw("lastPingDate"), thisping=raw("thisPingDate"),
                    app_version=app[0], channel=app[1], os=app[2], xpcomabi=app[3], platform_build_id=app[4],
                    app_build_id=app[5], ndays=len(days), ndays_with_session_data=len(fps),
                    country=None if country is None else text_of(country),
                    start_day=figs[0], active_ticks=figs[1], total_time=figs[2], main=figs[3],
                    first_paint=figs[4], session_restored=figs[5])
        return [dict(base, checksum=fp) for fp in fps]
    except Invalid:
        return []


def chain_heads(rows, n):
    """Heads by the literal definition: no other chain of the group extends it."""
    groups = {}
    for r in rows:
        groups.setdefault(r["checksum"], []).append(r)
    out = []
    for members in groups.values():
        if n == 0:
            if len(members) == 1:
                out.append(members[0])
            continue
        chains = {m["checksum_all"] for m in members}
        maximal = [c for c in chains if not any(o != c and o.startswith(c) for o in chains)]
        kept = []
        for c in maximal:
            kept.append(min((m for m in members if m["checksum_all"] == c), key=lambda m: m["id"]))
        kept.sort(key=lambda m: (-m["ndays_with_session_data"], m["id"]))
        out.extend(kept[:n])
    return out


def orphans(rows):
    """Orphans by union-and-count, as the all-days method states it."""
    groups = {}
    for r in rows:
        groups.setdefault(r["checksum"], []).append(r)
    union = []
    for members in groups.values():
        if len(members) < 2:
            continue

        def rank(m):
            return (m["thisping"] is not None, m["thisping"] or "", m["ndays_with_session_data"],
                    m["total_time"])
        best = max(rank(m) for m in members)
        head = min((m for m in members if rank(m) == best), key=lambda m: m["id"])
        union.append(head)
        union.extend(members)
    count = {}
    for r in union:
        count[(r["checksum"], r["id"])] = count.get((r["checksum"], r["id"]), 0) + 1
    result = set()
    for r in union:
        if count[(r["checksum"], r["id"])] == 1:
            result.add(tuple(sorted((k, v) for k, v in r.items() if k != "checksum")))
    return [dict(t) for t in result]


def snapshot(cells, lo, hi, column="data:json"):
    best = {}
    for c in cells:
        if c["column"] != column or not (lo <= c["ts"] < hi):
            continue
        k = (c["ts"], c["value"] is not None, c["value"] or "")
        if c["row_key"] not in best or k > best[c["row_key"]][0]:
            best[c["row_key"]] = (k, c["value"])
    return {rk: v for rk, (_, v) in best.items()}
