"""Day-by-day history of a report: session days, anchor, chain, fingerprints.

A report's ``data.days`` object maps day keys to that day's sections.  A day
*has sessions* when its previous-sessions object is true.  From those days
the profiles derive the anchor day (the earliest session day in the
look-back window), the anchor checksum, the history chain and the per-day
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthsift.functions import dates
from healthsift.functions.payload import (
    CURRENT_SESSION_KEY, PREVIOUS_SESSIONS_KEY, canonical_json, falsy_json, get, key, session_int,
)

SESSION_FIELDS = ["startDay", "activeTicks", "totalTime", "main", "firstPaint", "sessionRestored"]


def session_days(days: str, as_of, bound: int | None) -> Column:
    """Every per-day fact the profiles need, in passes that compute each once.

    ``code`` and ``bad_key`` describe the key; ``obj`` says whether the value
    is an object; ``sess`` marks a window day (code at or above ``bound``)
    whose previous-sessions object is true.  Spark evaluates array lambdas
    without sharing repeated sub-expressions, so intermediate values are
    carried as struct fields from one pass to the next.  The passes are
    written as one SQL expression, which the JVM parses in a single call.
    Without a ``bound``, only what errors need is computed, and no day is marked.
    """
    prev_path = "$" + key(PREVIOUS_SESSIONS_KEY)
    parts = (f"transform(map_entries(`{days}`), e -> named_struct('key', e.key, 'value', e.value, "
             f"{dates.parts_sql('e.key')}))")
    coded = (f"transform({parts}, x -> named_struct('key', x.key, 'value', x.value, "
             f"'code', {dates.code_from_parts_sql('x', 'x.key', as_of)}, "
             f"'bad_key', (NOT x.plain AND {dates.date_code_error_sql('x.key')})))")
    obj = "try_variant_get(x.value, '$', 'struct<`_v`: variant>') IS NOT NULL"
    if bound is None:
        return F.expr(f"transform({coded}, x -> named_struct('key', x.key, 'code', x.code, 'bad_key', x.bad_key, "
                      f"'obj', {obj}, 'sess', false))")
    sessions = (f"transform({coded}, x -> named_struct('key', x.key, 'code', x.code, 'bad_key', x.bad_key, "
                f"'obj', {obj}, "
                f"'prev_json', CASE WHEN coalesce(x.code >= {bound}, false) "
                f"THEN to_json(try_variant_get(x.value, '{prev_path}', 'variant')) END))")
    falsy = ("(x.prev_json IN ('null', 'false', '\"\"', '{}', '[]') "
             "OR coalesce(try_cast(x.prev_json AS DOUBLE) = 0, false))")
    return F.expr(f"transform({sessions}, x -> named_struct('key', x.key, 'code', x.code, "
                  f"'bad_key', x.bad_key, 'obj', x.obj, 'sess', x.prev_json IS NOT NULL AND NOT {falsy}))")


def previous_sessions(day_value: Column) -> Column:
    return get(day_value, "$" + key(PREVIOUS_SESSIONS_KEY))


def day_errors(entries: Column) -> tuple[Column, Column]:
    bad_key = F.exists(entries, lambda x: x["bad_key"])
    bad_value = F.exists(
        entries,
        lambda x: F.coalesce(x["code"] != F.lit(dates.MALFORMED), F.lit(True)) & ~x["obj"],
    )
    return bad_key, bad_value


def anchor_day(entries: Column) -> Column:
    """``(code, key)`` of the earliest window day with sessions; ties to the smallest key."""
    return F.array_min(F.transform(
        F.filter(entries, lambda x: x["sess"]),
        lambda x: F.struct(x["code"].alias("code"), x["key"].alias("key"))))


def window_history(entries: Column, days: Column) -> Column:
    """Window days with sessions in date order, each with its canonical JSON.

    Entries and map values share their order, so window days pair with
    their values by position; sorting by (code, key) orders the history.
    """
    return F.array_sort(F.transform(
        F.filter(F.arrays_zip(entries.alias("e"), F.map_values(days).alias("v")), lambda z: z["e"]["sess"]),
        lambda z: F.struct(z["e"]["code"].alias("code"), z["e"]["key"].alias("key"),
                           canonical_json(z["v"]).alias("json")),
    ))


def anchor_checksum(window: Column) -> Column:
    """SHA-1 of the anchor day key followed by that whole day's canonical JSON."""
    first = F.try_element_at(window, F.lit(1))
    return F.when(F.size(window) == 0, F.lit("")).otherwise(F.sha1(F.concat(first["key"], first["json"])))


def history_chain(window: Column, checksum: Column) -> Column:
    """The anchor checksum followed by ``0x<crc32>L`` for each later window day."""
    tokens = F.transform(
        F.slice(window, 2, F.greatest(F.size(window) - 1, F.lit(0))),
        lambda x: F.concat(F.lit("0x"), F.lower(F.hex(F.crc32(F.concat(x["key"], x["json"])))), F.lit("L")),
    )
    return F.when(F.size(window) == 0, F.lit("")).otherwise(F.concat(checksum, F.array_join(tokens, "")))


def day_sessions(days: Column) -> Column:
    """Per day: its key and its sessions' canonical JSON."""
    return F.transform(
        F.map_entries(days),
        lambda e: F.struct(
            e["key"].alias("key"),
            canonical_json(previous_sessions(e["value"])).alias("sessions"),
        ),
    )


def days_with_sessions(day_info: Column) -> Column:
    return F.filter(day_info, lambda x: ~falsy_json(x["sessions"]))


def day_fingerprints(day_info: Column) -> Column:
    """MD5 of the day key followed by its sessions' JSON, for each day with sessions."""
    return F.transform(days_with_sessions(day_info), lambda x: F.md5(F.concat(x["key"], x["sessions"])))


def current_session(section: Column) -> tuple[list[Column], Column, Column]:
    """The six current-session figures, whether any is unusable, and whether the object is false.

    A false (missing, null or empty) object gives -1 for every figure.
    """
    current = get(section, "$" + key(CURRENT_SESSION_KEY))
    current_false = falsy_json(canonical_json(current))
    values, any_error = [], F.lit(False)
    for f in SESSION_FIELDS:
        value, err = session_int(get(current, "$." + f))
        values.append(F.when(current_false, F.lit(-1)).otherwise(value))
        any_error = any_error | F.coalesce(~current_false & err, F.lit(False))
    return values, any_error, current_false
