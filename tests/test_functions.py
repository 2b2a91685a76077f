"""Unit tests for column expressions and JSON parsing."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hemicycle.functions import bitmaps, identifiers, members, paths, text, times, votes
from hemicycle.sources.documents import parse_documents

CASES = {
    times.parse_timestamp: {
        "2025-01-03": datetime(2025, 1, 3),
        "2025-01-03T23:30:00-05:00": datetime(2025, 1, 4, 4, 30),
        "2025-01-03 00:10+0530": datetime(2025, 1, 2, 18, 40),
        "2025-01-03T00:00:00.25-00:30": datetime(2025, 1, 3, 0, 30, 0, 250000),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-02-30": None,
        "2025-01-03T25:00:00": None,
        "2025-01-03-05:00": None,
        "2025-01-03\n": None,
        "0000-01-01": None,
        "2025": None,
        "now": None,
        None: None,
    },
    times.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "0000-01-01": None,
    },
    text.strip: {" \t a  b \n": "a  b", " ": "", "\u200ba": "\u200ba", None: None},
    text.whole_number: {
        "007": 7,
        "-3": -3,
        " 7": None,
        "7.0": None,
        "2147483648": None,
    },
    text.fold_ascii: {" A\x0b\tÉ B ": "a É b"},
    text.words: {"To fund Écoles, 12 of them": ["fund", "écoles", "them"]},
    identifiers.congress_of: {"h1-119.2025": "119", "h1-x.5-7.": "7", "h1-119": None},
    identifiers.congresses_in: {"h-1.-2.-1.": ["1", "2"], "h": []},
    members.party_code: {
        "Democrat": "D",
        "democrat": "-",
        "Whig": "-",
        "": "-",
        None: "-",
    },
    paths.amendment_path: {
        "samdt7-119": "119/amendments/samdt/samdt7/data.json",
        "supamdt7-119": None,
        "samdt7-119\n": None,
    },
    paths.congress_folder: {
        "007/x": "007",
        "119": None,
        "misc119/x": None,
        "１/x": None,
    },
    votes.normalize_position: {
        "Aye": "Yea",
        "aye": "aye",
        "Emmer": "Present",
        "No": "Nay",
    },
    votes.carried: {"Bill Passed": True, "passed": False, "Rejected": False},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression(spark, function):
    df = spark.createDataFrame([(value,) for value in CASES[function]], "value string")
    assert (
        dict(df.select("value", function(F.col("value"))).collect()) == CASES[function]
    )


def test_bitmaps_handle_word_boundaries(spark):
    id_col = F.col("id")
    bits = bitmaps.bitmap_agg(id_col, id_col.isin(0, 62, 63, 64))
    by_word = spark.range(130).groupBy(bitmaps.word_index(id_col))
    counts = by_word.agg(
        F.bit_count(bits),
        *(bitmaps.count_set_bits_below(bits, F.lit(n)) for n in (0, 63))
    )
    assert sorted(counts.collect()) == [(0, 3, 0, 2), (1, 1, 0, 1), (2, 0, 0, 0)]


def parse(spark, bodies: list[str], schema: str) -> list[tuple]:
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return [tuple(row) for row in parse_documents(df, schema).drop("body").collect()]


def test_rejects_malformed_json(spark):
    # These malformed inputs are synthetic.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1}]}',
        '{"a": 1}, {}',
    ]
    malformed += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1, "b": {"c": 2,}}',
        '{"a": 01}',
        "",
        "\n",
    ]
    assert parse(spark, malformed, "struct<a: string>") == [(False, None)] * len(
        malformed
    )


def test_non_object_json_parses_to_null(spark):
    values = ["null", "[]", '[{"a": 1}]', '"{}"', "7"]
    assert parse(spark, values, "struct<a: string>") == [(True, None)] * len(values)


def test_schema_mismatch_nulls_only_the_affected_value(spark):
    body = '{"n": 119, "s": "x", "l": [{"id": 1}, "VP", null, {}, "{}"]}'
    schema = "struct<n: string, s: struct<id: string>, l: array<struct<id: string>>>"
    assert parse(spark, [body], schema) == [
        (True, ("119", None, [("1",), None, None, (None,), None]))
    ]
