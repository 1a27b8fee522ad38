"""Every report job against the plain-Python model, on tables with nulls, repeated rows and broken reports."""

import datetime as dt
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
import xxhash

from healthsift.operators import counts
from healthsift.plans import catalog
from healthsift.schemas import CHAIN_COLUMNS, DAY_HASH_COLUMNS, FLAT_COLUMNS, ORPHAN_COLUMNS

from . import model

AS_OF = "2014-06-01"
APP = ("app_version", "channel", "os", "xpcomabi")


def plain(value):
    """Maps and lists as sorted text, so that rows can be counted."""
    if isinstance(value, list):
        return tuple(sorted(map(repr, map(plain, value))))
    return tuple(sorted(value.items())) if isinstance(value, dict) else value


def rows(dicts, columns):
    return Counter(tuple(plain(d[c]) for c in columns) for d in dicts)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def m(spark, folder):
    """Model tables of the three exports."""
    def utc(ts):
        return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)

    cells = [r.asDict() | {"ts": utc(r.ts)} for r in spark.read.parquet(f"{folder}/report_cells.parquet").collect()]
    pairs = spark.read.parquet(f"{folder}/report_pairs.parquet").collect()
    lines = catalog.read_report_lines(spark, folder).collect()
    snapshot = model.snapshot(cells, dt.datetime(1970, 1, 1), dt.datetime(2014, 6, 1))
    store = model.snapshot(cells, dt.datetime(2014, 1, 1), dt.datetime(2014, 6, 1))
    out = SimpleNamespace(pairs=pairs, snapshot=snapshot)
    out.flat = [model.flat_row(i, val, AS_OF) for i, val in snapshot.items()]
    out.flat_pairs = [model.flat_row(p.id, p.val, AS_OF) for p in pairs]
    out.meta = [model.chain_row(p.id, p.val, "2014-03-06", AS_OF) for p in pairs]
    out.anchored = [r for r in out.meta if r["valid"] and r["chosen_date"]]
    out.heads = model.chain_heads(out.anchored, 1)
    out.hashes = [h for p in pairs for h in model.hash_rows(p.id, p.val)]
    out.orphans = model.orphans(out.hashes)
    out.dedup = {name: [r for i, val in source for r in [model.dedup_row(i, val, "2014-01-15", AS_OF)] if r["valid"] and len(r["checksum"]) == 40]
                 for name, source in (("store", store.items()), ("lines", [(x.id, x.val) for x in lines]))}
    out.orphan_ids = {r["id"] for r in out.orphans}
    out.head_ids = {r["id"] for r in out.heads}
    return out


def addons(flat, *keys):
    return Counter(tuple(r[k] for k in keys) + (a["name"],) for r in flat for a in r["addons"])


def platform_of_addons(flat, count):
    """(version, channel, smallest os, smallest xpcomabi, add-on, count)."""
    seen = defaultdict(list)
    for r in flat:
        for a in r["addons"]:
            seen[r["app_version"], r["channel"], a["name"]].append(r)
    return Counter((v, c, min(r["os"] for r in rs), min(r["xpcomabi"] for r in rs), name, count(rs)) for (v, c, name), rs in seen.items())


def counted(counter):
    return Counter((*k, n) if isinstance(k, tuple) else (k, n) for k, n in counter.items())


def date_classes(m):
    def class_of(text):
        try:
            code = model.date_code(text, AS_OF)
        except model.Invalid:
            return "not_numeric"
        return {-1: "missing_or_malformed", 0: "too_old", 99999: "future", None: "impossible_date"}.get(code, "ok")

    out = Counter()
    for p in m.pairs:
        try:
            doc = model.loads(p.val)
            if model.version_of(doc) != 2:
                continue
        except model.Invalid:
            continue
        texts = {f: doc.get(f) for f in ("lastPingDate", "thisPingDate")}
        out.update((f, class_of(t if isinstance(t, str) else None)) for f, t in texts.items())
        days = (doc.get("data") or {}).get("days")
        out.update(("day_key", class_of(k)) for k in (days if isinstance(days, dict) else ()))
    return counted(out)


def hardware(m):
    seen = defaultdict(list)
    for r in m.flat:
        if r["valid"]:
            seen[r["os"], r["arch"], r["cpus"]].append(r["memory_in_mb"])
    return Counter((*k, len(v), sum(v) / len(v)) for k, v in seen.items())


def orphan_shares(m):
    ids = {(h["os"], h["channel"], h["id"]) for h in m.hashes}
    out = Counter()
    for os, channel in {k[:2] for k in ids}:
        mine = [i for o, c, i in ids if (o, c) == (os, channel)]
        lost = sum(i in m.orphan_ids for i in mine)
        out[os, channel, len(mine), lost, lost / len(mine)] += 1
    return out


def largest_groups(m):
    groups = defaultdict(list)
    for r in m.anchored:
        groups[r["checksum"]].append(r["checksum_all"])
    top = sorted(groups.items(), key=lambda g: (-len(g[1]), g[0]))[:20]
    return Counter((i + 1, k, len(v), len(set(v))) for i, (k, v) in enumerate(top))


def per_anchor_day(m):
    anchored, heads = (Counter(r["chosen_date"] for r in x) for x in (m.anchored, m.heads))
    return Counter((d, n, heads[d], n - heads[d]) for d, n in anchored.items())


def active_days(m):
    active = set()
    for p in m.pairs:
        if p.id in m.head_ids:
            try:
                days = model.loads(p.val)["data"]["days"]
            except (model.Invalid, KeyError, TypeError):
                continue
            for k, v in days.items():
                try:
                    code = model.date_code(k, AS_OF)
                except model.Invalid:
                    continue
                if code not in (None, -1, 0, 99999) and isinstance(v, dict) and v.get(model.PREV):
                    active.add((dt.date(code // 10000, code // 100 % 100, code % 100), p.id))
    return counted(Counter(d for d, _ in active))


def agreement(m):
    return counted(Counter((i in m.head_ids, i in m.orphan_ids) for i in {r["id"] for r in m.anchored}))


def disagreement(m):
    out = defaultdict(lambda: [0, 0, 0])
    for i, channel in {(r["id"], r["channel"]) for r in m.anchored}:
        head, orphan = i in m.head_ids, i in m.orphan_ids
        out[channel] = [a + b for a, b in zip(out[channel], (1, head and orphan, not head and not orphan))]
    return Counter((k, *v) for k, v in out.items())


def stages(m):
    valid = sum(r["valid"] and r["version"] == 2 for r in m.meta)
    return Counter([("pairs", len(m.pairs)), ("valid_v2", valid), ("anchored", len(m.anchored)), ("heads", len(m.heads)),
                    ("linkable", len({h["id"] for h in m.hashes})), ("orphans", len(m.orphans))])


def group_sizes(m):
    sizes = Counter(Counter((r["this"], r["last"], r["checksum"]) for r in m.dedup["lines"]).values())
    return Counter((size, groups, size * groups) for size, groups in sizes.items())


def top_addons(m):
    by_channel = defaultdict(list)
    for (version, channel, name), n in addons(m.flat, "app_version", "channel").items():
        by_channel[version, channel].append((-n, name))
    return Counter((*k, i + 1, name, -n) for k, v in by_channel.items() for i, (n, name) in enumerate(sorted(v)[:10]))


def clusters(m):
    """Reports by the smallest id that shared days lead to."""
    label = {h["id"]: h["id"] for h in m.hashes}
    days = defaultdict(set)
    for h in m.hashes:
        days[h["checksum"]].add(h["id"])
    changed = True
    while changed:
        changed = False
        for ids in days.values():
            least = min(label[i] for i in ids)
            for i in ids:
                if label[i] != least:
                    label[i], changed = least, True
    out = defaultdict(set)
    for i, c in label.items():
        out[c].add(i)
    return out


def cluster_heads(m):
    rank = {h["id"]: ((h["thisping"] is not None, h["thisping"] or ""), h["ndays_with_session_data"], h["total_time"]) for h in m.hashes}
    out = Counter()
    for c, ids in clusters(m).items():
        best = max(rank[i] for i in ids)
        out[c, min(i for i in ids if rank[i] == best), len(ids)] += 1
    return out


def sampled(m):
    def signed(n):
        return n - 2 ** 64 if n >> 63 else n
    return [r for r in m.flat if signed(xxhash.xxh64_intdigest(r["id"].encode(), 42)) % 100 == 0]


def linkable(m):
    n = Counter(h["checksum"] for h in m.hashes)
    return [h for h in m.hashes if n[h["checksum"]] > 1]


JOBS = {
    catalog.export_flat_reports: lambda m: rows(m.flat, FLAT_COLUMNS),
    catalog.addon_report: lambda m: platform_of_addons(m.flat, len),
    catalog.addon_counts_from_pairs: lambda m: counted(addons(m.flat_pairs, "app_version", "channel")),
    catalog.addon_rows: lambda m: Counter((r["id"], r["app_version"], r["channel"], a["name"], a.get("userDisabled"), plain(a)) for r in m.flat for a in r["addons"]),
    catalog.extract_chain_metadata: lambda m: rows(m.meta, CHAIN_COLUMNS),
    catalog.deorphan_singletons: lambda m: rows(model.chain_heads(m.anchored, 0), CHAIN_COLUMNS),
    catalog.extract_day_hashes: lambda m: rows(m.hashes, DAY_HASH_COLUMNS),
    catalog.linkable_reports: lambda m: rows(linkable(m), DAY_HASH_COLUMNS),
    catalog.find_orphans: lambda m: rows(m.orphans, ORPHAN_COLUMNS),
    catalog.orphan_share_by_platform: orphan_shares,
    catalog.largest_anchor_groups: largest_groups,
    catalog.orphans_by_anchor_day: per_anchor_day,
    catalog.new_profiles_by_anchor_day: lambda m: counted(Counter(r["chosen_date"] for r in m.heads)),
    catalog.country_counts_on_heads: lambda m: counted(Counter(r["country"] for r in m.heads)),
    catalog.heads_platform_counts: lambda m: counted(Counter(tuple(r[c] for c in APP) for r in m.heads)),
    catalog.heads_addon_counts: lambda m: platform_of_addons([r for r in m.flat_pairs if r["id"] in m.head_ids], lambda rs: len({r["id"] for r in rs})),
    catalog.platform_report: lambda m: counted(Counter(tuple(r[c] for c in APP) for r in m.flat)),
    catalog.daily_active_heads: active_days,
    catalog.deorphan_method_agreement: agreement,
    catalog.method_disagreement_by_channel: disagreement,
    catalog.dedup_then_deorphan_counts: stages,
    catalog.dedup_group_size_histogram: group_sizes,
    catalog.top_addons_per_channel: top_addons,
    catalog.hardware_profile_counts: hardware,
    catalog.version_mix_by_ping_day: lambda m: counted(Counter((r["this"], r["version"], r["valid"]) for r in m.flat)),
    catalog.daily_upload_counts: lambda m: counted(Counter((r["this"], r["version"]) for r in m.flat if r["valid"])),
    catalog.sample_reports: lambda m: rows(sampled(m), FLAT_COLUMNS),
    catalog.date_code_audit: date_classes,
    catalog.cluster_heads: cluster_heads,
    catalog.cluster_size_distribution: lambda m: counted(Counter(map(len, clusters(m).values()))),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_equals_the_model(spark, folder, m, job):
    got = [r.asDict() for r in job(spark, folder).collect()]
    want = JOBS[job](m)
    assert want and rows(got, got[0].keys()) == want


def test_addon_reports_are_sorted_by_count(spark, folder):
    for job in (catalog.addon_report, catalog.addon_counts_from_pairs):
        n = [r["cnt"] for r in job(spark, folder).collect()]
        assert n == sorted(n) and len(set(n)) > 2
    sizes = [r["n"] for r in counts.order_by_count(catalog.documents_duplicate_counts(spark, folder), "n", ascending=False).collect()]
    assert sizes == sorted(sizes, reverse=True)


def test_duplicates_in_the_store_keep_one_report_of_each_group(spark, folder, m):
    got = [r.asDict() for r in catalog.store_dedup_survivors(spark, folder).collect()]
    key = lambda r: (r["this"], r["last"], r["checksum"])
    assert Counter(map(key, got)) == Counter(set(map(key, m.dedup["store"])))
    members = rows(m.dedup["store"], got[0].keys())
    assert all(r in members for r in rows(got, got[0].keys()))


def test_trial_export_takes_the_first_ids(spark, folder, m, monkeypatch):
    monkeypatch.setattr(catalog, "TRIAL_ROWS", 25)
    got = [r.asDict() for r in catalog.limit_rows(spark, folder).collect()]
    assert rows(got, FLAT_COLUMNS) == rows(sorted(m.flat, key=lambda r: r["id"].encode())[:25], FLAT_COLUMNS)


def test_estimates_are_near_the_model(spark, folder, m):
    installs = addons(m.flat)
    got = {r["name"]: r["est_cnt"] for r in catalog.approx_top_addons(spark, folder).collect()}
    assert got == {name: n for (name,), n in installs.items() if n >= 0.01 * sum(installs.values())}
    anchors = defaultdict(set)
    for r in m.anchored:
        anchors[r["channel"]].add(r["checksum"])
    got = {r["channel"]: r["anchors"] for r in catalog.approx_distinct_anchors_by_channel(spark, folder).collect()}
    assert got.keys() == anchors.keys() and all(abs(n - len(anchors[c])) <= 0.05 * len(anchors[c]) for c, n in got.items())
    days = defaultdict(list)
    for r in m.anchored:
        days[r["os"]].append(r["ndays_with_session_data"])
    for r in catalog.approx_session_day_quantiles(spark, folder).collect():
        mine = sorted(days.pop(r["os"]))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            at = int(q * len(mine))
            assert mine[max(0, at - 1)] <= value <= mine[min(len(mine) - 1, at + 1)]
    assert not days


def test_one_document_is_kept_for_each_text(spark, folder):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = catalog.documents_pick_one(spark, folder).collect()
    assert len(got) == len(set(docs.values())) and all(docs[r.doc_id] == r.text for r in got)
