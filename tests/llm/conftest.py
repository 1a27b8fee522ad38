"""Documents made up for the tests: copies, near copies, odd rows and columns with clashing names."""

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, code long, n long, size long, row string, "
          "lines string, removed string, component long, start long, stratum string")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bcdfglmnprst") for _ in range(rng.randint(1, 4))) for _ in range(n))


def texts():
    long = prose(1, 300)
    words = long.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    passage = prose(2, 60)
    return {
        0: long, 1: long, 2: near, 3: None, 4: "", 5: " \n\t ", 6: "one two", 7: "one two", 8: passage,
        9: prose(3, 80) + "\n" + passage + "\n" + prose(4, 40), 10: prose(5, 30) + "\n" + passage, 11: "again and " * 200,
        12: "é ü " * 50, 13: prose(6, 4000), 14: "\x01 \x02 \x00 end", 15: prose(7, 120),
    }


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "é"][i % 4], i, i, i, i, "x", "x", "x", i, i, None) for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
