"""Reading report JSON as Spark variants.

``try_parse_json`` turns the payload text into a VARIANT once per report;
paths are then read with ``try_variant_get``, which yields null both for a
missing key and for a value of the wrong shape.  ``to_json`` of a variant is
canonical (keys sorted at every level, no white space), which is what the
checksums hash, so results never depend on key order or spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Section keys inside a report, as they appear in the payloads.
ADDONS_KEY = "org.vendor.addons.active"
SYSINFO_KEY = "org.vendor.sysinfo.sysinfo"
CURRENT_SESSION_KEY = "org.vendor.appSessions.current"
PREVIOUS_SESSIONS_KEY = "org.vendor.appSessions.previous"
APP_INFO_KEY = "engineAppInfo"


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a variant; bad or null text gives null."""
    return F.try_parse_json(text)


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """Read ``path`` (e.g. ``$.data.last["a.b"]``) from a variant, or null."""
    return F.try_variant_get(v, path, type_)


def key(name: str) -> str:
    """Path step for a key that may contain dots."""
    return '["' + name + '"]'


def as_object(v: Column) -> Column:
    """The variant as a map of its fields, or null when it is not an object."""
    return get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    """Whether a value is an object; reading one field does not copy the others."""
    return get(v, "$", "struct<`_v`: variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    """True for a missing value or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def canonical_json(v: Column) -> Column:
    """Canonical JSON text of a variant: sorted keys, no white space."""
    return F.to_json(v)


def falsy_json(j: Column) -> Column:
    """Whether canonical JSON text ``j`` is a false value.

    Missing, null, false, zero, the empty string, the empty object and the
    empty array are false; everything else is true.
    """
    return (
        j.isNull()
        | j.isin("null", "false", '""', "{}", "[]")
        | F.coalesce(j.try_cast("double") == 0, F.lit(False))
    )


def truthy(v: Column) -> Column:
    return ~falsy_json(canonical_json(v))


def scalar_text(v: Column) -> Column:
    """Text of a JSON value as a report field prints it.

    Strings print raw, booleans as ``True``/``False``, null as ``None``,
    numbers as their digits and nested values as canonical JSON.
    """
    return text_from_json(canonical_json(v), get(v, "$", "string"))


def text_from_json(j: Column, raw: Column) -> Column:
    """``scalar_text`` from a value's canonical JSON ``j`` and string cast ``raw``."""
    return (
        F.when(j.isNull(), F.lit(None))
        .when(j == "null", F.lit("None"))
        .when(j == "true", F.lit("True"))
        .when(j == "false", F.lit("False"))
        .when(j.startswith('"'), raw)
        .otherwise(j)
    )


def app_field(v: Column) -> Column:
    """An app-info field: false values (missing, null, empty) become 'UA'."""
    return F.when(falsy_json(canonical_json(v)), F.lit("UA")).otherwise(scalar_text(v))


_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def int_field(v: Column, default: int) -> tuple[Column, Column]:
    """Read a JSON value as an integer the way a lenient reader does.

    Returns ``(value, error)``.  False values give ``default``; integer
    numbers and integer text convert; a fractional number truncates; true is
    1; anything else (such as ``"four"``) is an error.
    """
    j = canonical_json(v)
    text = get(v, "$", "string")
    is_text = j.startswith('"')
    ok_text = is_text & text.rlike(_INT_TEXT)
    value = (
        F.when(falsy_json(j), F.lit(default))
        .when(ok_text, F.trim(text).try_cast("int"))
        .when(is_text, F.lit(None))
        .when(j == "true", F.lit(1))
        .when(j.rlike(r"^-?[0-9]+$"), j.try_cast("int"))
        .when(j.rlike(r"^-?[0-9.eE+-]+$"), j.try_cast("double").try_cast("int"))
        .otherwise(F.lit(None))
    )
    error = ~falsy_json(j) & value.isNull()
    return value.cast("int"), error


def session_int(v: Column) -> tuple[Column, Column]:
    """Read a current-session figure: its text must be an integer.

    Missing, null or empty gives -1 and 0 stays 0; ``"12.5"``, ``12.5`` or
    ``true`` are errors.  Returns ``(value, error)``.
    """
    j = canonical_json(v)
    text = get(v, "$", "string")
    absent = j.isNull() | (j == "null") | (j == '""')
    ok = text.rlike(_INT_TEXT) & (j.startswith('"') | j.rlike(r"^-?[0-9]+$"))
    value = F.when(absent, F.lit(-1)).when(ok, F.trim(text).try_cast("int"))
    error = ~absent & value.isNull()
    return value, error


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying expensive expressions into filters.

    Predicate pushdown substitutes projected expressions into the filters it
    moves down, which would re-parse every payload once per predicate.
    Passing the row through a one-element generator keeps later filters
    above the extraction, so each payload is parsed exactly once.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols))))
