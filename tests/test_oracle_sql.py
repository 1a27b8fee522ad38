"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from healthsift.plans import catalog

CASES = [
    ("read_report_lines", catalog.REPORT_LINE_FIELDS_SQL, ["report_lines"]),
    ("export_raw_snapshot", catalog.NEWEST_CELL_PER_KEY_SQL, ["report_cells"]),
    ("events_snapshot_scan", catalog.NEWEST_EVENT_PER_USER_SQL, ["events"]),
    ("documents_duplicate_counts", catalog.DOCUMENT_TEXT_COUNTS_SQL, ["documents"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES)
@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, sql, tables, data_set):
    folder = f"{data_dir}/{data_set}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = getattr(catalog, name)(spark, folder).collect()

    def norm(rows):
        return sorted(tuple(str(v.replace(tzinfo=None)) if hasattr(v, "tzinfo") and v is not None else repr(v)
                            for v in r) for r in rows)
    assert norm(got) == norm(want)
