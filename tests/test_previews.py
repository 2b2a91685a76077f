"""Tests for reports on the synthetic ``tests.corpus`` download, with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from hemicycle.reports import download, previews, scans
from tests import corpus
from tests.corpus import vote_path
from tests.support import records, rows_of, write_tables

ARRIVAL_TIME = datetime(2026, 4, 1)
H2, S1 = "h2-119.2025", "s1-119.2025"
FILES = corpus.files()
BODIES = {
    path: json.dumps(body) for path, body in FILES.items() if path.startswith("119/")
}
# Synthetic edge cases: a file that no loader reads and a truncated JSON file.
BODIES |= {
    "119/votes/2025/h1/data.xml": "<é/>",
    "119/bills/hr/hr2/data.json": '{"bill_id": ',
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_file_records(kind: str) -> list[dict]:
        rows = (
            (*file, ARRIVAL_TIME)
            for file in BODIES.items()
            if file[0].startswith(f"119/{kind}/")
        )
        return records("path body modified_at", *rows)

    roster_rows = (
        ("current", json.dumps(person)) for person in FILES["legislators.json"]
    )
    return write_tables(
        tmp_path_factory.mktemp("download"),
        roster=records("list_name body", *roster_rows, ("historical", "null")),
        bill_files=make_file_records("bills"),
        amendment_files=make_file_records("amendments"),
        vote_files=make_file_records("votes"),
        legislators=records(
            "id bioguide_id",
            *(
                (member, member)
                for member in ("A000001", "C000003", "H000008", "P000000")
            ),
            ("S002", "B000002"),
        ),
        bills=records(
            "bill_id title short_title sponsor_id status status_at",
            (
                "hr1-119",
                "To plant trees.",
                "",
                "A000001",
                "NEW",
                datetime(2025, 1, 10, 0, 0, 0, 9),
            ),
        ),
        amendments=records(
            "amendment_id source_filename", ("hamdt5-119", "x"), ("samdt7-119", "x")
        ),
        ballots=records(
            "vote_id legislator_id position original_position",
            (H2, "A000001", "Yea", "Yea"),
            (H2, "H000008", "Yea", "Aye"),
        ),
    )


def test_discover_congresses_reports_file_counts_and_size_in_bytes(spark, folder):
    total_bytes = len("".join(BODIES.values()).encode())
    actual = rows_of(download.discover_congresses(spark, folder))
    assert actual == [("119", 2, 2, 9, 1, total_bytes, ARRIVAL_TIME)]


def test_every_roster_entry_has_one_outcome(spark, folder):
    assert rows_of(download.roster_accounting(spark, folder)) == [
        ("current", "bad_party", 1),
        ("current", "left_before_2010", 2),
        ("current", "loaded", 5),
        ("historical", "malformed", 1),
    ]


def test_field_profile_types_quoted_numbers_as_strings_and_excludes_unreadable_files(
    spark, folder
):
    profile_df = download.field_profile(spark, folder).filter(
        "field IN ('number', 'nomination')"
    )
    assert rows_of(profile_df) == [
        ("bill_files", "number", "string", 1, 1.0),
        ("vote_files", "nomination", "object", 2, 2 / 9),
        ("vote_files", "number", "number", 9, 1.0),
    ]


def test_scans_keep_invalid_files_with_reject_reason(spark, folder):
    assert rows_of(
        scans.scan_bills(spark, folder), "source_filename", "bill_id", "reason"
    ) == [
        ("119/bills/hr/hr1/data.json", "hr1-119", None),
        ("119/bills/hr/hr2/data.json", None, "unreadable"),
    ]
    actual = rows_of(
        scans.scan_amendments(spark, folder), "amendment_id", "sponsor_id", "reason"
    )
    assert actual == [("hamdt5-119", None, None), ("samdt7-119", "B000002", None)]


def test_unnest_ballots_skips_non_object_voters(spark, folder):
    ballots_df = scans.unnest_ballots(spark, folder).filter(f"vote_id = '{S1}'")
    assert rows_of(ballots_df, "legislator_id", "position") == [
        ("S002", "Yea"),
        ("S007", "Nay"),
    ]


def test_amendment_ordinals_index_from_end_of_list(spark, folder):
    assert rows_of(previews.resolve_vote_amendments(spark, folder)) == [
        (vote_path("h2"), H2, "h-bill", "hamdt5-119"),
        (vote_path("h3"), "h3-119.2025", "h-bill", "hamdt9-119"),
        (vote_path("s1"), S1, "s", "samdt7-119"),
    ]


def test_voted_amendment_without_source_file_gets_placeholder(spark, folder):
    missing = rows_of(
        previews.find_missing_amendments(spark, folder), "amendment_id", "path"
    )
    assert missing == [("hamdt9-119", "119/amendments/hamdt/hamdt9/data.json")]
    placeholders_df = previews.placeholder_amendments(spark, folder).drop("purpose")
    assert rows_of(placeholders_df) == [
        ("hamdt9-119", "hr1-119", "P000000", "h", "119", "na")
    ]


def test_bill_changes_distinguishes_null_from_empty_string_and_ignores_subseconds(
    spark, folder
):
    assert rows_of(previews.bill_changes(spark, folder)) == [
        ("hr1-119", "short_title", "", None),
        ("hr1-119", "status", "NEW", "REFERRED"),
    ]


def test_ballot_corrections_ignores_position_synonyms(spark, folder):
    actual = rows_of(previews.ballot_corrections(spark, folder))
    assert actual == [(H2, "H000008", "Yea", "Nay", vote_path("h2"))]


def test_ballots_of_unknown_legislator_are_rejected(spark, folder):
    actual = rows_of(
        previews.refused_ballots(spark, folder), "vote_id", "legislator_id", "reason"
    )
    assert actual == [
        (S1, "S007", "missing_parent"),
        ("s2-119.2025", "S007", "missing_parent"),
    ]
