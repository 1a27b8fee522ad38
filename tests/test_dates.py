from pyspark.sql import functions as F

from healthsift.functions import dates

AS_OF = "2014-03-06"


def test_date_codes(spark):
    cases = [
        (None, -1, False), ("", -1, False), ("2014/01/05", -1, False), ("2014-1-5", -1, False),
        ("2013-05-22", 0, False), ("2012-99-99", 0, False), ("2013-05-23", 20130523, False),
        ("2014-03-08", 20140308, False), ("2014-03-09", 99999, False), ("2015-99-99", 99999, False),
        ("2014-02-30", None, False), ("abcd-ef-gh", None, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", dates.date_code("s", AS_OF).alias("c"),
                    dates.date_code_error("s").alias("e")).collect()
    assert [(r["s"], r["c"], r["e"]) for r in got] == cases


def test_window_bound():
    assert dates.window_bound("2014-03-06", "2014-06-01") == 20130907
    # before 2013-11-19 the bound falls before the first valid day
    assert dates.window_bound("2013-11-18", "2014-06-01") == 0


def test_date_classes(spark):
    df = spark.createDataFrame([("2014-02-30",), ("abcd-ef-gh",), ("2014-01-02",), (None,)], "s string")
    got = [r[0] for r in df.select(dates.date_class("s", AS_OF)).collect()]
    assert got == ["impossible_date", "not_numeric", "ok", "missing_or_malformed"]
