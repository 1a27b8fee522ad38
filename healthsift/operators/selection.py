"""Per-group selection: keep one row, keep the heads of history chains,
number rows in order.

Groups here can be very large: cloned profiles share their first days, so
one anchor checksum or one day fingerprint may hold a large share of all
rows.  None of these operators gathers a whole group into one task.  They
use ordinary aggregates (which pre-aggregate on the map side), joins on
keys that include a per-row part, and group limits that Spark applies
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthsift.session import shared_dir


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def pick_one(df: DataFrame, keys: list[str], order_by: Column | None = None, seed: int = 0,
             id_col: str = "id") -> DataFrame:
    """One row per group of ``keys``.

    The survivor is the row with the smallest ``order_by`` value; by default
    that is a seeded hash of ``id_col``, a repeatable stand-in for a random
    choice.  Remaining ties go to the smallest row, so retries always pick
    the same one.  The choice is a ``min`` aggregate: each map task keeps one
    candidate per group before the shuffle.
    """
    if order_by is None:
        order_by = F.xxhash64(F.lit(seed), F.col(id_col))
    others = [c for c in df.columns]
    best = F.min(F.struct(order_by.alias("__rank"), *[F.col(c) for c in others]))
    return df.groupBy(*keys).agg(best.alias("__best")).select(*[F.col("__best." + c).alias(c) for c in others])


def top_n_per_group(df: DataFrame, keys: list[str], order_by: list[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order.

    Spark plans ``row_number() <= n`` as a group limit that already runs on
    the map side, so at most ``n`` rows per group and task are shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rn", rank_col)
    return ranked.drop("__rn")


def prefix_hashes(tokens: Column, seed: Column) -> Column:
    """Two independent 64-bit rolling hashes of every prefix of ``tokens``.

    Element ``j`` (1-based) identifies the first ``j`` tokens; both hash
    chains start from ``seed`` (normally a hash of the group), so equal
    prefixes from different groups never meet.
    """
    start = F.array(F.struct(seed.alias("a"), F.xxhash64(seed, F.lit("b")).alias("b"))).cast(
        "array<struct<a:bigint,b:bigint>>")
    rolled = F.aggregate(
        tokens, start,
        lambda acc, t: F.concat(acc, F.array(F.struct(
            F.xxhash64(F.try_element_at(acc, F.lit(-1))["a"], t).alias("a"),
            F.xxhash64(t, F.try_element_at(acc, F.lit(-1))["b"], F.lit(7)).alias("b"),
        ))),
    )
    return F.slice(rolled, 2, F.size(tokens))


def maximal_chains(df: DataFrame, group: str | list[str], tokens: Column) -> DataFrame:
    """Rows whose token sequence no other row of the group extends.

    A row is dropped when its tokens are a proper prefix of another row's.
    Every row emits a 128-bit key for each of its proper prefixes; a row is
    maximal when its own full-length key is not among them.  This is a
    distinct and an anti-join on hashed keys, so even a group holding a
    third of all rows spreads evenly over the cluster.
    """
    groups = [group] if isinstance(group, str) else list(group)
    with_keys = df.withColumn("__ph", prefix_hashes(tokens, F.xxhash64(*[F.col(g) for g in groups])))
    n = F.size(F.col("__ph"))
    own = with_keys.withColumn("__len", n).withColumn("__last", F.try_element_at(F.col("__ph"), F.lit(-1)))
    own = own.select("*", F.col("__last.a").alias("__a"), F.col("__last.b").alias("__b")).drop("__last")
    prefixes = with_keys.select(
        F.posexplode(F.slice(F.col("__ph"), 1, F.greatest(n - 1, F.lit(0)))).alias("__pos", "__k")
    ).select(
        (F.col("__pos") + 1).alias("__len"), F.col("__k.a").alias("__a"), F.col("__k.b").alias("__b")
    ).distinct()
    kept = own.join(prefixes, ["__len", "__a", "__b"], "left_anti")
    return kept.drop("__ph", "__len", "__a", "__b")


def chain_heads(df: DataFrame, max_per_group: int, group: str = "checksum", chain: str = "checksum_all",
                length: str = "ndays_with_session_data", id_col: str = "id",
                tokens: Column | None = None) -> DataFrame:
    """Up to ``max_per_group`` maximal chains per group, longest first.

    Within a group a row is dropped when its chain is a proper prefix of
    another row's; among rows with the same chain only the smallest id
    survives; of the surviving chains the first ``max_per_group`` by
    ``length`` descending, then id, are kept.  With ``max_per_group = 0``
    only groups holding a single row survive.  Output rows are unchanged
    input rows.

    ``tokens`` splits a chain into its steps; by default a report chain is
    its 40-character anchor checksum followed by ``0x...L`` day tokens.
    """
    cols = df.columns
    if max_per_group <= 0:
        agg = df.groupBy(group).agg(
            F.count(F.lit(1)).alias("__n"),
            F.min(F.struct(*[F.col(c) for c in cols])).alias("__row"))
        return agg.where(F.col("__n") == 1).select(*[F.col("__row." + c).alias(c) for c in cols])

    others = [c for c in cols if c not in (chain, group)]
    ordered = [id_col] + [c for c in others if c != id_col]
    distinct_chains = df.groupBy(group, chain).agg(
        F.min(F.struct(*[F.col(c) for c in ordered])).alias("__row")
    ).select(group, chain, *[F.col("__row." + c).alias(c) for c in ordered])
    if tokens is None:
        tokens = report_chain_tokens(F.col(chain))
    maximal = maximal_chains(distinct_chains, group, tokens)
    heads = top_n_per_group(maximal, [group], [F.col(length).desc(), F.col(id_col).asc()], max_per_group)
    return heads.select(*cols)


def report_chain_tokens(chain: Column) -> Column:
    """Steps of a report history chain: the anchor checksum, then each day token."""
    days = F.filter(F.split(F.substring(chain, 41, 1 << 30), "L"), lambda t: t != "")
    return F.concat(F.array(F.substring(chain, 1, 40)), days)


def enumerate_in_group(df: DataFrame, key: str, order_by: list[Column], name: str = "i",
                       partitions: int | None = None) -> DataFrame:
    """Number each group's rows from 1 in ``order_by`` order.

    Rows are range-partitioned on the group key and the sort keys, so a huge
    group is cut into ordered slices held by different tasks.  Each slice
    numbers its rows locally; a small table of per-slice counts gives every
    slice its starting offset within the group.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key)] + order_by
    slice_w = Window.partitionBy("__part", key)
    # The slice assignment must be the same for the numbering and for the
    # offsets, so the numbered slices are checkpointed before either is used.
    local = (df.repartitionByRange(n, *sort_cols)
             .withColumn("__part", F.spark_partition_id())
             .withColumn("__local", F.row_number().over(slice_w.orderBy(*order_by)))
             .withColumn("__cnt", F.count(F.lit(1)).over(slice_w))
             .checkpoint())
    counts = local.select("__part", key, "__cnt").distinct()
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0))).drop("__cnt")
    out = local.join(offsets, ["__part", key]).withColumn(
        name, (F.col("__offset") + F.col("__local")).cast("int"))
    return out.select(*df.columns, name)
