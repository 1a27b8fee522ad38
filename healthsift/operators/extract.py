"""The four extraction profiles: report JSON to typed rows.

Each profile reads ``(id, payload)`` rows, parses every payload once and
derives its columns with Spark expressions.  A report that breaks a
profile's rules gets an error reason; the profile then either keeps it as a
sentinel row (``valid = false``) or drops it, as its table requires.

* ``flatten_reports``  - one flat row per report (versions 2 and 3).
* ``dedup_metadata``   - ping dates and anchor checksum, for exact dedup.
* ``chain_metadata``   - anchor checksum plus the history chain, for chains.
* ``day_hashes``       - one row per day with sessions, fingerprinted.

``extraction_log`` exposes the version seen and the error of every input
row for any profile; ``ingest_stats`` and ``rejected_reports`` count and
list them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsift.functions import dates
from healthsift.functions.history import (
    anchor_checksum, anchor_day, current_session, day_errors, day_fingerprints, day_sessions, days_with_sessions,
    history_chain, session_days, window_history,
)
from healthsift.functions.payload import (
    ADDONS_KEY, APP_INFO_KEY, CURRENT_SESSION_KEY, SYSINFO_KEY,
    as_object, canonical_json, falsy_json, fence, get, int_field, is_json_null, is_object,
    app_field, is_string, key, parse_payload, scalar_text, text_from_json,
)
from healthsift.schemas import (
    APP_COLUMNS, BUILD_COLUMNS, CHAIN_COLUMNS, DAY_HASH_COLUMNS, DEDUP_COLUMNS, FLAT_COLUMNS,
    SESSION_COLUMNS,
)

PROFILES = ("flat", "dedup", "chain", "hashes")

_APP_FIELDS = ["version", "updateChannel", "os", "xpcomabi"]
_BUILD_FIELDS = ["platformBuildID", "appBuildID"]


# What a log of the extraction needs of each report.
LOG_COLUMNS = ("id", "payload", "version_seen", "error")


def _parse(raw: DataFrame, id_col: str, payload_col: str, wanted: Sequence[str] | None) -> DataFrame:
    parsed = raw.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(payload_col).cast("string").alias("payload"),
    ).withColumn("doc", parse_payload(F.col("payload")))
    return fence(parsed.select(*[c for c in ("id", "payload") if wanted is None or c in wanted], "doc"))


def _fenced(d: DataFrame, columns: dict[str, str | Column], wanted: Sequence[str] | None) -> DataFrame:
    """The ``wanted`` columns (default: all) behind a fence.  A fence hides which columns are used, so others go before it."""
    return fence(d.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()
                            if wanted is None or name in wanted]))


def _first_error(*checks: tuple[Column, str]) -> Column:
    """Reason of the first failing check, or null when all pass."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for cond, reason in checks])


def _with_ping_text(d: DataFrame, field: str) -> DataFrame:
    """Add the raw value and string text of a ping date field as columns."""
    d = d.withColumn(f"{field}_v", get(F.col("doc"), f"$.{field}"))
    return d.withColumn(f"{field}_text", get(F.col(f"{field}_v"), "$", "string"))


def _ping(field: str, as_of) -> tuple[Column, Column]:
    """Date code of a ping date field and whether it makes the report invalid."""
    v = F.col(f"{field}_v")
    missing = is_json_null(v)
    code = F.when(missing, F.lit(dates.MALFORMED)).otherwise(dates.date_code(f"{field}_text", as_of))
    error = ~missing & (~is_string(v) | dates.date_code_error(f"{field}_text"))
    return code, error


# ---------------------------------------------------------------- flat

def _flat_stage(raw: DataFrame, as_of, id_col: str, payload_col: str, wanted: Sequence[str] | None = None) -> DataFrame:
    d = _parse(raw, id_col, payload_col, wanted)
    doc = F.col("doc")
    version = get(doc, "$.version", "int")
    d = d.withColumn("version_seen", version)
    v2 = F.col("version_seen") == 2
    v3 = F.col("version_seen") == 3
    d = d.withColumn(
        "section", F.when(v2, get(doc, "$.data.last")).when(v3, get(doc, "$.environments.current"))
    ).withColumn(
        "gai", F.when(v2, get(doc, "$." + APP_INFO_KEY)).when(v3, get(F.col("section"), "$." + APP_INFO_KEY))
    )
    section, gai = F.col("section"), F.col("gai")
    d = _with_ping_text(_with_ping_text(d, "lastPingDate"), "thisPingDate")
    last_code, last_err = _ping("lastPingDate", as_of)
    this_code, this_err = _ping("thisPingDate", as_of)
    addons = as_object(get(section, "$" + key(ADDONS_KEY)))
    sysinfo = get(section, "$" + key(SYSINFO_KEY))
    sys_false = falsy_json(canonical_json(sysinfo))
    cpus, cpus_err = int_field(get(sysinfo, "$.cpuCount"), 0)
    memory, memory_err = int_field(get(sysinfo, "$.memoryMB"), 0)
    arch_v = get(sysinfo, "$.architecture")
    arch = F.when(falsy_json(canonical_json(arch_v)), F.lit("UA")).otherwise(scalar_text(arch_v))

    d = d.withColumn("addon_entries", F.transform(
        F.filter(F.map_entries(addons), lambda e: e["key"] != "_v"),
        lambda e: F.struct(e["key"].alias("key"), as_object(e["value"]).alias("fields"))))
    entries = F.col("addon_entries")
    # Two passes over each add-on's fields, so that the JSON text of a value
    # is computed once (array lambdas do not share repeated sub-expressions).
    addon_maps = F.transform(
        entries,
        lambda e: F.map_concat(
            F.map_filter(
                F.transform_values(
                    F.transform_values(e["fields"], lambda k, v: F.struct(
                        canonical_json(v).alias("j"), get(v, "$", "string").alias("s"))),
                    lambda k, t: text_from_json(t["j"], t["s"])),
                lambda k, v: k != "name",
            ),
            F.create_map(F.lit("name"), e["key"]),
        ),
    )
    error = _first_error(
        (doc.isNull(), "payload is not valid JSON"),
        (F.col("version_seen").isNull(), "version is missing or not an integer"),
        (~(v2 | v3), "unsupported version"),
        (~is_object(section), "report section is missing"),
        (last_err, "lastPingDate is not a usable date"),
        (this_err, "thisPingDate is not a usable date"),
        (~is_json_null(gai) & ~is_object(gai), "app info is not an object"),
        (addons.isNull(), "add-on section is missing"),
        (F.exists(F.map_entries(addons), lambda e: (e["key"] != "_v") & ~is_object(e["value"])), "add-on entry is not an object"),
        (~sys_false & ~is_object(sysinfo), "hardware section is not an object"),
        (cpus_err, "cpuCount is not a number"),
        (memory_err, "memoryMB is not a number"),
    )
    return _fenced(d, {
        "id": "id", "payload": "payload", "version_seen": "version_seen", "error": error, "last": last_code, "this": this_code,
        **{c: app_field(get(gai, "$." + f)) for f, c in zip(_APP_FIELDS, APP_COLUMNS)},
        "addons": addon_maps, "cpus": cpus, "memory_in_mb": memory, "arch": arch,
    }, wanted)


def flatten_reports(raw: DataFrame, as_of, id_col: str = "id", payload_col: str = "val",
                    columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Flatten version 2 and 3 reports into the ``flat`` table.

    Every input row gives one output row; a report that fails extraction
    keeps its id and payload with ``valid = false`` and zero/'0' fields.
    Only ``columns`` are extracted: add-ons, for example, cost more than all
    others together.
    """
    s = _flat_stage(raw, as_of, id_col, payload_col, ("version_seen", "error", *("payload" if c == "data" else c for c in columns)))
    ok = F.col("error").isNull()

    # What invalid reports show instead.
    empty = {"last": F.lit(0), "this": F.lit(0), **dict.fromkeys(APP_COLUMNS, F.lit("0")), "cpus": F.lit(0), "memory_in_mb": F.lit(0),
             "arch": F.lit("0"), "addons": F.array().cast("array<map<string,string>>")}
    out = {"id": "id", "valid": ok, "version": F.when(ok, F.col("version_seen")).otherwise(F.lit(0)).cast("int"),
           **{c: F.when(ok, F.col(c)).otherwise(value) for c, value in empty.items()}, "data": "payload"}
    return _fenced(s, {c: out[c] for c in columns}, None)


# --------------------------------------------------------------- dedup

def _dedup_stage(raw: DataFrame, start_date, as_of, id_col: str, payload_col: str,
                 lookback_days: int = 180, wanted: Sequence[str] | None = None) -> DataFrame:
    bound = dates.window_bound(start_date, as_of, lookback_days)
    d = _parse(raw, id_col, payload_col, wanted)
    doc = F.col("doc")
    d = d.withColumn("version_seen", get(doc, "$.version", "int"))
    v2 = F.col("version_seen") == 2
    gai = get(doc, "$." + APP_INFO_KEY)
    d = _with_ping_text(_with_ping_text(d, "lastPingDate"), "thisPingDate")
    last_code, last_err = _ping("lastPingDate", as_of)
    this_code, this_err = _ping("thisPingDate", as_of)
    d = d.withColumn("days", as_object(get(doc, "$.data.days")))
    d = d.withColumn("entries", session_days("days", as_of, bound if wanted is None else None))
    d = d.withColumn("anchor", anchor_day(F.col("entries")))
    bad_key, bad_value = day_errors(F.col("entries"))
    anchor_key = F.col("anchor")["key"]
    checksum = F.when(anchor_key.isNull(), F.lit("")).otherwise(
        F.sha1(F.concat(anchor_key, canonical_json(F.try_element_at(F.col("days"), anchor_key))))
    )
    error = _first_error(
        (doc.isNull(), "payload is not valid JSON"),
        (F.col("version_seen").isNull(), "version is missing or not an integer"),
        (v2 & ~is_object(get(doc, "$.data.last")), "report section is missing"),
        (v2 & last_err, "lastPingDate is not a usable date"),
        (v2 & this_err, "thisPingDate is not a usable date"),
        (v2 & ~is_json_null(gai) & ~is_object(gai), "app info is not an object"),
        (v2 & F.col("days").isNull(), "day history is missing"),
        (v2 & bad_key, "a day key is not a usable date"),
        (v2 & bad_value, "a day value is not an object"),
    )
    return _fenced(d, {
        "id": "id", "payload": "payload", "version_seen": "version_seen", "error": error, "is_v2": v2, "last": last_code, "this": this_code,
        **{c: app_field(get(gai, "$." + f)) for f, c in zip(_APP_FIELDS, APP_COLUMNS)},
        "checksum": checksum, "chosen_date": F.coalesce(anchor_key, F.lit("")), "ndays": F.size(F.col("days")),
    }, wanted)


def dedup_metadata(raw: DataFrame, start_date, as_of, id_col: str = "id", payload_col: str = "val",
                   lookback_days: int = 180) -> DataFrame:
    """Per-report dedup metadata (``dedup_meta``), payload kept as ``val``.

    The anchor is the earliest day with sessions on or after ``start_date``
    minus the look-back; ``checksum`` is the SHA-1 of its key followed by
    that whole day's canonical JSON.  Reports other than version 2 and
    failing reports become sentinel rows.
    """
    s = _dedup_stage(raw, start_date, as_of, id_col, payload_col, lookback_days)
    ok = F.col("error").isNull() & F.col("is_v2")

    def pick(c: str, sentinel) -> Column:
        return F.when(ok, F.col(c)).otherwise(sentinel).alias(c)

    out = s.select(
        "id", ok.alias("valid"),
        F.when(ok, F.lit(2)).otherwise(F.lit(0)).cast("int").alias("version"),
        pick("last", F.lit(0)), pick("this", F.lit(0)),
        *[pick(c, F.lit("0")) for c in APP_COLUMNS],
        pick("checksum", F.lit("")), pick("chosen_date", F.lit("")),
        F.when(ok, F.col("ndays")).otherwise(F.lit(0)).cast("int").alias("ndays"),
        F.col("payload").alias("val"),
    )
    return fence(out).select(*DEDUP_COLUMNS)


# --------------------------------------------------------------- chain

def _chain_stage(raw: DataFrame, start_date, as_of, id_col: str, payload_col: str,
                 lookback_days: int = 180, wanted: Sequence[str] | None = None) -> DataFrame:
    bound = dates.window_bound(start_date, as_of, lookback_days)
    d = _parse(raw, id_col, payload_col, wanted)
    doc = F.col("doc")
    d = d.withColumn("version_seen", get(doc, "$.version", "int"))
    v2 = F.col("version_seen") == 2
    gai = get(doc, "$." + APP_INFO_KEY)
    d = _with_ping_text(_with_ping_text(d, "lastPingDate"), "thisPingDate")
    last_code, last_err = _ping("lastPingDate", as_of)
    this_code, this_err = _ping("thisPingDate", as_of)
    d = d.withColumn("days", as_object(get(doc, "$.data.days")))
    d = d.withColumn("entries", session_days("days", as_of, bound if wanted is None else None))
    bad_key, bad_value = day_errors(F.col("entries"))
    d = d.withColumn("window", window_history(F.col("entries"), F.col("days")))
    w = F.col("window")
    d = d.withColumn("checksum", anchor_checksum(w))
    first = F.try_element_at(w, F.lit(1))
    checksum = F.col("checksum")
    chain = history_chain(w, checksum)
    error = _first_error(
        (doc.isNull(), "payload is not valid JSON"),
        (F.col("version_seen").isNull(), "version is missing or not an integer"),
        (v2 & ~is_object(get(doc, "$.data.last")), "report section is missing"),
        (v2 & ~is_object(gai), "app info is missing"),
        (v2 & F.col("days").isNull(), "day history is missing"),
        (v2 & bad_key, "a day key is not a usable date"),
        (v2 & bad_value, "a day value is not an object"),
        (v2 & last_err, "lastPingDate is not a usable date"),
        (v2 & this_err, "thisPingDate is not a usable date"),
    )
    return _fenced(d, {
        "id": "id", "payload": "payload", "version_seen": "version_seen", "error": error, "is_v2": v2, "last": last_code, "this": this_code,
        **{c: app_field(get(gai, "$." + f)) for f, c in zip(_APP_FIELDS + _BUILD_FIELDS, APP_COLUMNS + BUILD_COLUMNS)},
        "checksum": checksum, "checksum_all": chain, "chosen_date": F.coalesce(first["key"], F.lit("")),
        "ndays": F.size(F.col("days")), "ndays_with_session_data": F.size(w), "country": get(doc, "$.geoCountry", "string"),
        "window_days": F.transform(w, lambda day: day["key"]),
    }, wanted)


def chain_metadata(raw: DataFrame, start_date, as_of, id_col: str = "id", payload_col: str = "val",
                   lookback_days: int = 180) -> DataFrame:
    """Per-report chain metadata (``chain_meta``); the payload is dropped.

    ``checksum_all`` is the anchor checksum followed, for each later window
    day in date order, by ``0x``, the hex CRC-32 of the day key plus the
    day's canonical JSON, and ``L``.  Each token ends in ``L``, so a string
    prefix of a chain is always a whole-day prefix.
    """
    s = _chain_stage(raw, start_date, as_of, id_col, payload_col, lookback_days)
    ok = F.col("error").isNull() & F.col("is_v2")

    def pick(c: str, sentinel) -> Column:
        return F.when(ok, F.col(c)).otherwise(sentinel).alias(c)

    out = s.select(
        "id", ok.alias("valid"),
        F.when(ok, F.lit(2)).otherwise(F.lit(0)).cast("int").alias("version"),
        pick("last", F.lit(0)), pick("this", F.lit(0)),
        *[pick(c, F.lit("0")) for c in APP_COLUMNS + BUILD_COLUMNS],
        pick("checksum", F.lit("")), pick("checksum_all", F.lit("")), pick("chosen_date", F.lit("")),
        F.when(ok, F.col("ndays")).otherwise(F.lit(0)).cast("int").alias("ndays"),
        F.when(ok, F.col("ndays_with_session_data")).otherwise(F.lit(0)).cast("int").alias("ndays_with_session_data"),
        F.when(ok, F.col("country")).otherwise(F.lit("U/A")).alias("country"),
    )
    return fence(out).select(*CHAIN_COLUMNS)


def chain_days(raw: DataFrame, start_date, as_of, id_col: str = "id", payload_col: str = "val",
               lookback_days: int = 180) -> DataFrame:
    """``(id, checksum, checksum_all, days)`` of anchored reports: the day keys behind the parts of each chain."""
    s = _chain_stage(raw, start_date, as_of, id_col, payload_col, lookback_days)
    return s.where(F.col("error").isNull() & F.col("is_v2") & (F.col("chosen_date") != "")).select(
        "id", "checksum", "checksum_all", F.col("window_days").alias("days"))


# -------------------------------------------------------------- hashes

def _hash_stage(raw: DataFrame, id_col: str, payload_col: str, wanted: Sequence[str] | None = None) -> DataFrame:
    d = _parse(raw, id_col, payload_col, wanted)
    doc = F.col("doc")
    d = d.withColumn("version_seen", get(doc, "$.version", "int"))
    v2 = F.col("version_seen") == 2
    d = d.withColumn("section", get(doc, "$.data.last"))
    d = d.withColumn("days", as_object(get(doc, "$.data.days")))
    d = d.withColumn("day_info", day_sessions(F.col("days")))
    info = F.col("day_info")
    d = d.withColumn("fingerprints", day_fingerprints(info))
    gai = get(doc, "$." + APP_INFO_KEY)
    session_values, any_session_error, current_false = current_session(F.col("section"))
    current = get(F.col("section"), "$" + key(CURRENT_SESSION_KEY))
    error = _first_error(
        (doc.isNull(), "payload is not valid JSON"),
        (F.col("version_seen").isNull(), "version is missing or not an integer"),
        (v2 & ~is_object(F.col("section")), "report section is missing"),
        (v2 & F.col("days").isNull(), "day history is missing"),
        (v2 & F.exists(F.map_values("days"), lambda day: ~is_object(day)), "a day value is not an object"),
    )
    # These count only in reports with sessions, which cost more to find and are looked for last.
    session_error = _first_error(
        (v2 & ~is_object(gai), "app info is missing"),
        (v2 & ~current_false & ~is_object(current), "current session is not an object"),
        (v2 & any_session_error, "a current-session figure is not an integer"),
    )
    error = F.coalesce(error, F.when(session_error.isNotNull() & (F.size(days_with_sessions(info)) > 0), session_error))
    return _fenced(d, {
        "id": "id", "payload": "payload", "version_seen": "version_seen", "error": error, "is_v2": v2,
        "lastping": get(doc, "$.lastPingDate", "string"), "thisping": get(doc, "$.thisPingDate", "string"),
        **{c: app_field(get(gai, "$." + f)) for f, c in zip(_APP_FIELDS + _BUILD_FIELDS, APP_COLUMNS + BUILD_COLUMNS)},
        "fingerprints": "fingerprints", "ndays": F.size(F.col("days")), "ndays_with_session_data": F.size(F.col("fingerprints")),
        "country": get(doc, "$.geoCountry", "string"), **{c: v.cast("int") for v, c in zip(session_values, SESSION_COLUMNS)},
        "session_days": days_with_sessions(info),
    }, wanted)


def day_hashes(raw: DataFrame, id_col: str = "id", payload_col: str = "val") -> DataFrame:
    """One row per (report, day with sessions): the ``day_hashes`` table.

    ``checksum`` is the MD5 of the day key followed by the canonical JSON of
    that day's previous-sessions object.  Only valid version 2 reports with
    at least one session day give rows; there is no date window.
    """
    s = _hash_stage(raw, id_col, payload_col, ["error", "is_v2", "fingerprints", *DAY_HASH_COLUMNS])
    s = s.where(F.col("error").isNull() & F.col("is_v2") & (F.col("ndays_with_session_data") > 0))
    out = s.select(
        "id", F.lit(True).alias("valid"), F.lit(2).alias("version"), "lastping", "thisping",
        *APP_COLUMNS, *BUILD_COLUMNS,
        F.explode("fingerprints").alias("checksum"),
        F.col("ndays").cast("int").alias("ndays"),
        F.col("ndays_with_session_data").cast("int").alias("ndays_with_session_data"),
        "country", *SESSION_COLUMNS,
    )
    return out.select(*DAY_HASH_COLUMNS)


def fingerprinted_days(raw: DataFrame, id_col: str = "id", payload_col: str = "val") -> DataFrame:
    """``(id, checksum, day, sessions)``: the rows of ``day_hashes`` with the day and sessions behind each checksum."""
    s = _hash_stage(raw, id_col, payload_col, ["id", "error", "is_v2", "fingerprints", "session_days"]).where(F.col("error").isNull() & F.col("is_v2"))
    rows = s.select("id", F.explode(F.arrays_zip("fingerprints", "session_days")).alias("d"))
    return rows.select("id", F.col("d.fingerprints").alias("checksum"), F.col("d.session_days.key").alias("day"), "d.session_days.sessions")


# ------------------------------------------------------------ diagnostics

def extraction_log(raw: DataFrame, profile: str, *, as_of=None, start_date=None,
                   id_col: str = "id", payload_col: str = "val", with_payload: bool = True) -> DataFrame:
    """``(profile, id, val, version_seen, error)`` for every input row.

    Counts need neither the id nor the payload; ``with_payload = False`` leaves both out.
    """
    wanted = LOG_COLUMNS if with_payload else LOG_COLUMNS[2:]
    if profile == "flat":
        s = _flat_stage(raw, as_of, id_col, payload_col, wanted)
    elif profile == "dedup":
        s = _dedup_stage(raw, start_date, as_of, id_col, payload_col, wanted=wanted)
    elif profile == "chain":
        s = _chain_stage(raw, start_date, as_of, id_col, payload_col, wanted=wanted)
    elif profile == "hashes":
        s = _hash_stage(raw, id_col, payload_col, wanted)
    else:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    rows = ["id", F.col("payload").alias("val")] if with_payload else []
    return s.select(F.lit(profile).alias("profile"), *rows, "version_seen", "error")


def _version_counter(profile: str, version: Column) -> Column:
    if profile == "flat":
        return F.when(version == 2, F.lit("docv2")).when(version == 3, F.lit("docv3"))
    if profile == "dedup":
        return F.when(version == 2, F.lit("docv2")).when(version.isNotNull(), F.lit("v3records"))
    return F.when(version.isNotNull(), F.concat(F.lit("docv"), version.cast("string")))


def counter_rows(log: DataFrame, profile: str) -> DataFrame:
    """Explode an extraction log into one row per counter increment."""
    counters = F.array(
        _version_counter(profile, F.col("version_seen")),
        F.when(F.col("error").isNotNull(), F.lit("errors")),
    )
    return log.select("profile", F.explode(counters).alias("counter")).where(F.col("counter").isNotNull())


def ingest_stats(logs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Counts per (profile, counter) over extraction logs, zero counts omitted."""
    rows = None
    for profile, log in logs:
        part = counter_rows(log, profile)
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("profile", "counter").agg(F.count(F.lit(1)).alias("n"))


def rejected_reports(logs: list[DataFrame]) -> DataFrame:
    """Input rows each profile rejected as errors, with payload and reason."""
    rows = None
    for log in logs:
        part = log.where(F.col("error").isNotNull()).select(
            "profile", "id", "val", F.col("error").alias("reason"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
