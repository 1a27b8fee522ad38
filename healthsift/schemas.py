"""Column layouts of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

APP_COLUMNS = ["app_version", "channel", "os", "xpcomabi"]
BUILD_COLUMNS = ["platform_build_id", "app_build_id"]
SESSION_COLUMNS = ["start_day", "active_ticks", "total_time", "main", "first_paint", "session_restored"]

FLAT_COLUMNS = ["id", "valid", "version", "last", "this", *APP_COLUMNS,
                "addons", "cpus", "memory_in_mb", "arch", "data"]

DEDUP_COLUMNS = ["id", "valid", "version", "last", "this", *APP_COLUMNS,
                 "checksum", "chosen_date", "ndays", "val"]

CHAIN_COLUMNS = ["id", "valid", "version", "last", "this", *APP_COLUMNS, *BUILD_COLUMNS,
                 "checksum", "checksum_all", "chosen_date", "ndays", "ndays_with_session_data", "country"]

DAY_HASH_COLUMNS = ["id", "valid", "version", "lastping", "thisping", *APP_COLUMNS, *BUILD_COLUMNS,
                    "checksum", "ndays", "ndays_with_session_data", "country", *SESSION_COLUMNS]

DAY_HASH_SCHEMA = T.StructType([
    T.StructField(c, T.BooleanType() if c == "valid" else T.IntegerType() if c in {"version", "ndays", "ndays_with_session_data", *SESSION_COLUMNS}
                  else T.StringType()) for c in DAY_HASH_COLUMNS])

ORPHAN_COLUMNS = [c for c in DAY_HASH_COLUMNS if c != "checksum"]

RAW_PAIR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("val", T.StringType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
