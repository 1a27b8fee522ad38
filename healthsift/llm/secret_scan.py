"""Secret scan with multipart credential linking.

Some secrets show by themselves: assigned passwords and tokens, cloud access identifiers, long
hexadecimal keys.  Others look like ordinary text alone: a user name, a service address, a long
mixed string.  Those weak parts are reported only where the parts that complete a credential stand
near them in the same paragraph; an interval join over positions finds them.

All of it runs as built-in functions and joins; positions count code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import documents, stored

# Kinds that stand alone: pattern, and the length that its whole match or a group must have.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Kinds that need others: "key" has to mix upper case, lower case and digits.
WEAK = {
    "user": (r"""(?i)\b(?:user|username|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 3),
    "key": (r"(?<![A-Za-z0-9/+=_-])(?=[A-Za-z/+=_-]*[0-9])(?=[a-z0-9/+=_-]*[A-Z])(?=[A-Z0-9/+=_-]*[a-z])[A-Za-z0-9/+=_-]{32,}", 0, 32),
    "endpoint": (r"""\b(?:https?|wss?|s?ftp|ssh|s3|amqp|redis|mysql|postgresql|mongodb)://[^\x20\x09-\x0D"'<>]+""", 0, 8),
}
KINDS = [*STRONG, *WEAK]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "key": "secret", "endpoint": "endpoint"}
NEEDS = {"user": ("secret", "endpoint"), "key": ("identifier",), "endpoint": ("identifier", "secret")}
# Code points between the starts of two parts of one credential.
REACH = 300

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
SPAN = "struct<start:int,kind:int,end:int,scope:int,text:string>"


def running_sums(values: Column) -> Column:
    """Sum of each element of an array and all before it.

    Each pass adds the element 1, 2, 4, ... places before, so the time grows little faster than the array.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def add(sums: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= back, F.get(sums, i - back)).otherwise(0))

    return F.reduce(passes, values, add)


def matches(text: Column, kind: str) -> Column:
    """Spans of all matches of a kind, leftmost first.

    The matches are put between marks, and the lengths of the pieces between the marks add up to
    their places.  ``text`` must be free of the marks.  scope: blank lines before the match.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    pieces = F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), OPEN, -1)
    measured = F.transform(pieces, lambda p: F.struct(
        p.alias("text"), (F.length(p) - F.when(F.instr(p, CLOSE) > 0, 1).otherwise(0)).alias("length"),
        (F.length(p) - F.length(F.replace(p, F.lit("\n\n"), F.lit("\n")))).alias("blank")))

    def spans(m: Column) -> Column:
        ends, scopes = running_sums(m["length"]), running_sums(m["blank"])
        placed = F.arrays_zip(m["text"].alias("text"), m["length"].alias("length"), ends.alias("end"), m["blank"].alias("blank"), scopes.alias("scope"))
        return F.transform(F.filter(placed, lambda p: F.instr(p["text"], CLOSE) > 0), lambda p: F.struct(
            (p["end"] - p["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (p["end"] - p["length"] + F.instr(p["text"], CLOSE) - 1).alias("end"), (p["scope"] - p["blank"]).alias("scope"),
            F.substring_index(p["text"], CLOSE, 1).alias("text")))

    # The array of one element names the pieces, so that they are measured once.
    found = F.flatten(F.transform(F.array(measured), spans))
    return F.filter(found, lambda s: F.length(F.regexp_extract(s["text"], pattern if group else "(?s).*", group)) >= least)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def linked_parts(found: DataFrame) -> DataFrame:
    """``(doc_id, text_code, linked)``: the weak spans that others complete, by document."""
    parts = found.where("exists(weak, s -> true)").select(
        "doc_id", "text_code", F.explode(F.concat("strong", "weak")).alias("s")).distinct().select("doc_id", "text_code", "s")
    roles = F.array(*(F.lit(ROLES[k]) for k in KINDS))
    keys = ["doc_id", "text_code", "scope", "cell"]
    cell = F.floor(F.col("s.start") / REACH)
    # Parts within reach lie in the same stretch of the text or in a neighbouring one.
    others = parts.select("doc_id", "text_code", F.col("s.scope").alias("scope"), F.col("s.start").alias("near"), roles[F.col("s.kind")].alias("role"),
                          F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    weak = parts.where(F.col("s.kind") >= len(STRONG)).select("doc_id", "text_code", F.col("s.scope").alias("scope"), cell.alias("cell"), "s")
    met = weak.join(others, keys).where(F.abs(F.col("near") - F.col("s.start")) <= REACH).groupBy("doc_id", "text_code", "s").agg(
        F.collect_set("role").alias("roles"))
    complete = reduce(lambda a, b: a | b, (
        (F.col("s.kind") == KINDS.index(kind)) & F.forall(F.array(*map(F.lit, needs)), lambda r: F.array_contains("roles", r))
        for kind, needs in NEEDS.items()))
    return met.where(complete).groupBy("doc_id", "text_code").agg(F.collect_list("s").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs (doc_id, text)``; null texts count as empty.

    n_assign, n_access, n_hex: matches of the kinds that stand alone; base_sha256: digest of their
    spans.  spans: these and the weak parts that complete a credential, as ``kind:start:end``.
    """
    clean = F.replace(F.replace(F.coalesce("text", F.lit("")), F.lit(OPEN), F.lit(OTHER)), F.lit(CLOSE), F.lit(OTHER))
    texts = docs.select(F.col("doc_id").cast("long"), clean.alias("text"))
    short = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["scope"].alias("scope")))
    found = texts.select("doc_id", F.xxhash64("text").alias("text_code"),
                         short(F.concat(*(matches(F.col("text"), k) for k in STRONG))).alias("strong"),
                         short(F.concat(*(matches(F.col("text"), k) for k in WEAK))).alias("weak"))
    found = stored(found, "secrets")
    # A weak part inside a span that stands alone is no news.
    news = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    found = found.withColumn("weak", news)
    linked = stored(linked_parts(found), "linked-parts")
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.join(linked, ["doc_id", "text_code"], "left").select(
        "doc_id", *map(count, STRONG), F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.concat("strong", "linked"))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents(spark, tables_dir))
