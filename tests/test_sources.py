"""Round trips of every reader and writer, each in a fresh folder."""

import tempfile

from pyspark.sql import types as T

from healthsift.sources import files, text

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("valid", T.BooleanType()),
    T.StructField("n", T.IntegerType()), T.StructField("big", T.LongType()), T.StructField("s", T.StringType()),
])


def _rows():
    return [("a", True, 1, 10, "x y"), ("b", False, None, 0, None), ("ü😀", None, -3, 2**40, "")]


def test_tsv_round_trip_with_sidecar(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = tempfile.mkdtemp(prefix="tsv-") + "/out"
    text.write_tsv_with_schema(df, path, compression="snappy")
    back = text.read_tsv_with_schema(spark, path)
    assert back.schema == df.schema
    # unquoted text cannot tell '' from null: both read back as null
    want = sorted([tuple(None if v == "" else v for v in r) for r in _rows()], key=str)
    assert sorted(map(tuple, back.collect()), key=str) == want


def test_tsv_lines_are_unquoted(spark):
    df = spark.createDataFrame([("a", '{"k": "v, w"}')], "id string, val string")
    assert text.tsv_lines(df).first()[0] == 'a\t{"k": "v, w"}'


def test_read_report_lines_fields(spark):
    # made-up lines for the test, one per edge case
    lines = ["id1\t{}", "no-tab", "\t{}", "id2\t", "id3\t{}\textra", "id4\t{}\r", "ïd\t{\"n\":\"ß\"}"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in text.read_report_lines(df).collect()]
    assert got == [("id1", "{}"), ("no-tab", None), (None, "{}"), ("id2", None), ("id3", "{}"),
                   ("id4", "{}\r"), ("ïd", '{"n":"ß"}')]


def test_parquet_round_trip_and_projection(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = tempfile.mkdtemp(prefix="pq-") + "/out"
    files.write_parquet(df, path, block_size=1 << 20)
    assert sorted(map(tuple, files.read_parquet(spark, path).collect()), key=str) == sorted(_rows(), key=str)
    part = files.read_parquet_columns(spark, path, ["t::valid", "id"])
    assert part.columns == ["valid", "id"]
    renamed = files.read_parquet(spark, path, ["a", "b", "c", "d", "e"])
    assert renamed.columns == ["a", "b", "c", "d", "e"]


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("k1", '{"version":2}'), ("k2", "")], "id string, val string")
    path = tempfile.mkdtemp(prefix="seq-") + "/out"
    files.write_sequence_file(df, path)
    assert sorted(map(tuple, files.read_sequence_file(spark, path).collect())) == [("k1", '{"version":2}'), ("k2", "")]


def test_converted_archive_keeps_every_record(spark):
    rows = [("k1", "tab\tand\nbreak"), ("k1", "tab\tand\nbreak"), ("k2", ""), ("ü", " 😀 ")]
    path = tempfile.mkdtemp(prefix="seq-")
    files.write_sequence_file(spark.createDataFrame(rows, "id string, val string"), f"{path}/archive")
    back = files.convert_sequence_files(spark, f"{path}/archive", f"{path}/pairs")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
