"""Tests for audit and summary reports, using synthetic tables and hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from hemicycle.models import agreement, networks
from hemicycle.reports import audits, estimates, members, roll_calls
from tests.support import records, rows_of, write_tables

MAY_1, MAY_2, MAY_3 = (datetime(2025, 5, day) for day in (1, 2, 3))
H1, H2, H3, H4, H5, H10 = (f"h{number}-119.2025" for number in (1, 2, 3, 4, 5, 10))
POSITIONS = {"Y": "Yea", "N": "Nay", "-": "Not Voting", "P": "Present", "y": "yea"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: rows_of(
        report(spark, write_tables(tmp_path, **tables))
    )


def cast(codes_by_vote_id: dict[str, str]) -> list[dict]:
    """Build ballots for members A, B, C, etc. from one position code each (space = no ballot)."""
    return records(
        "vote_id legislator_id position original_position",
        *(
            (vote_id, chr(ord("A") + index), POSITIONS[code], POSITIONS[code])
            for vote_id, codes in codes_by_vote_id.items()
            for index, code in enumerate(codes)
            if code != " "
        ),
    )


def test_backlog_includes_voted_placeholders_and_is_case_sensitive(run):
    assert run(
        audits.download_backlog,
        bills=records("bill_id", ("b1",)),
        amendments=records(
            "amendment_id source_filename", ("a1", "x"), ("a2", "na"), ("a3", "na")
        ),
        vote_meta=records(
            "vote_id date bill_id amendment_id",
            (H1, MAY_1, "B1", "a1"),
            (H2, MAY_2, "b1", "a2"),
            (H3, MAY_3, "B1", None),
        ),
    ) == [("amendment", "a2", 1, MAY_2, MAY_2), ("bill", "B1", 2, MAY_1, MAY_3)]


def test_session_bounds_are_inclusive_and_end_at_midnight(run):
    after_end = MAY_3 + timedelta(microseconds=1)
    assert run(
        audits.session_match_audit,
        chamber_sessions=records(
            "congress chamber session party start_date end_date",
            ("118", "h", 2, "R", MAY_1, MAY_2),
            ("119", "h", 1, "D", MAY_2, MAY_3),
            ("119", "s", 1, "D", MAY_1, None),
        ),
        vote_meta=records(
            "vote_id chamber date",
            (H1, "h", MAY_1),
            (H2, "h", MAY_2),
            (H3, "h", after_end),
        ),
    ) == [(H2, "h", MAY_2, 2, "D,R"), (H3, "h", after_end, 0, None)]


def test_nominees_tied_on_latest_date_are_not_counted_as_hidden(run):
    vote_meta = records(
        "vote_id date nomination_title bill_id",
        (H1, MAY_1, "Alexandria Ash"),
        (H2, MAY_2, "Alexandria Aspen"),
        (H3, MAY_2, "Alexandria Alder"),
        (H4, MAY_3, "Alexandria Elm", "b1"),
        (H5, MAY_3, "alexandria Ash"),
    )
    actual = run(audits.nomination_key_collisions, vote_meta=vote_meta)
    assert actual == [("Alexandria", 3, 3, MAY_2, 1)]


def test_ballot_count_at_90_percent_of_lower_median_is_complete(run):
    counts = {
        f"h{n}-119.2025": count
        for n, count in enumerate([0, 8, 9, 10, 12, 12, 12, 12], 1)
    }
    assert run(
        audits.ballot_completeness,
        vote_meta=records(
            "vote_id chamber", *((vote_id, "h") for vote_id in [*counts, "odd"])
        ),
        ballots=cast({vote_id: "-" * count for vote_id, count in counts.items()}),
    ) == [(H1, "119", "h", 0, 10), (H2, "119", "h", 8, 10)]


def test_vote_number_gaps_start_at_one_and_handle_large_ranges(run):
    max_int = 2**31 - 1
    numbers = {H1: 3, H2: 3, H3: 4, H4: max_int, H5: -2, "h1-119.2026": 1, "h9": 9}
    vote_meta = records(
        "vote_id vote_number chamber", *((*item, "h") for item in numbers.items())
    )
    assert run(audits.vote_number_gaps, vote_meta=vote_meta) == [
        ("h", "119.2025", 1, 2, 2),
        ("h", "119.2025", 5, max_int - 1, max_int - 5),
    ]


def test_nonstandard_spelling_is_reported_as_unmapped(run):
    ballots = cast({H2: "YNyy", H10: "P-y"})
    assert run(audits.unmapped_responses, ballots=ballots) == [("yea", 3, 2, H10)]


def test_reconciliation_reports_each_mismatch_type(run):
    vote_ids_by_folder = {"h1": H1, "h2": H2, "h2 copy": H2, "h3": H3, "h4/deeper": H4}
    files = (
        (f"119/votes/2025/{folder}/data.json", json.dumps({"vote_id": vote_id}))
        for folder, vote_id in vote_ids_by_folder.items()
    )
    assert run(
        audits.vote_reconciliation,
        vote_files=records("path body", *files),
        vote_meta=records("vote_id date", (H1, MAY_1), (H2, MAY_1), (H5, MAY_1)),
    ) == [
        (H2, 2, "several_files"),
        (H3, 1, "not_stored"),
        (H4, 1, "misplaced"),
        (H5, 0, "no_file"),
    ]


def test_subtotals_count_distinct_bills(run):
    vote_meta = records(
        "vote_id chamber category date bill_id",
        (H1, "h", "passage", MAY_1, "b1"),
        ("s1-119.2025", "s", "passage", MAY_2, "b1"),
        ("odd", "s", "quorum", MAY_3),
    )
    rows = run(roll_calls.roll_call_counts, vote_meta=vote_meta)
    assert [sum(row[4] for row in rows if row[0] == level) for level in range(8)] == [
        3
    ] * 8
    assert [row for row in rows if row[0] in (3, 7)] == [
        (3, "119", "ALL", "ALL", 2, 1, MAY_2),
        (3, "none", "ALL", "ALL", 1, 0, MAY_3),
        (7, "ALL", "ALL", "ALL", 3, 1, MAY_3),
    ]


def test_tallies_include_roll_calls_without_ballots(run):
    assert run(
        roll_calls.roll_call_tallies,
        vote_meta=records("vote_id", (H1,), (H2,)),
        ballots=cast({H1: "YNNNP--y", H3: "Y"}),
    ) == [(H1, 1, 3, 1, 2, 1, -2, 0.25), (H2, 0, 0, 0, 0, 0, 0, None)]


def test_nomination_outcomes_floor_negative_waits_and_break_ties_lexicographically(run):
    cloture_at = MAY_1 + timedelta(seconds=0.5)
    vote_meta = records(
        "vote_id nomination_title category date result",
        (H1, "Ash", "cloture", cloture_at, "Agreed to"),
        (H2, "Ash", "nomination", MAY_1, "Confirmed"),
        (H10, "Ash", "nomination", MAY_1, "Rejected"),
        (H3, "Elm", "procedural", MAY_2, "Agreed to"),
    )
    assert run(roll_calls.nomination_outcomes, vote_meta=vote_meta) == [
        ("119", "Ash", 3, cloture_at, H2, "Confirmed", -1),
        ("119", "Elm", 1, None, None, None, None),
    ]


def test_party_history_splits_on_party_change_but_not_on_service_gap(run):
    def make_roster_entry(*terms: tuple) -> dict:
        rows = (
            (f"{start}-01-03", f"{end}-01-03", "rep", party)
            for start, end, party in terms
        )
        person = {
            "id": {"bioguide": "A"},
            "terms": records("start end type party", *rows),
        }
        return {"list_name": "current", "body": json.dumps(person)}

    roster = [
        make_roster_entry(
            (2007, 2009, "Whig"), (2001, 2003, "Whig"), ("soon", 2005, "Green")
        ),
        make_roster_entry(
            (2001, 2003, "Whig"), (2009, 2011, None), (2011, 2013, "Whig")
        ),
    ]
    assert run(members.member_party_history, roster=roster) == [
        ("A", 1, "rep", "Whig", date(2001, 1, 3), date(2009, 1, 3), 2),
        ("A", 2, "rep", "unknown", date(2009, 1, 3), date(2011, 1, 3), 1),
        ("A", 3, "rep", "Whig", date(2011, 1, 3), date(2013, 1, 3), 1),
    ]


def test_position_reversals_ignore_absences_and_non_passage_votes(run):
    assert run(
        members.position_reversals,
        vote_meta=records(
            "vote_id date bill_id category",
            (H1, MAY_1, "b1", "passage"),
            (H2, MAY_2, "b1", "passage"),
            (H10, MAY_2, "b1", "passage-suspension"),
            (H3, MAY_3, "b1", "amendment"),
            (H4, MAY_3, "b2", "passage"),
        ),
        ballots=cast({H1: "YYY", H10: "-NY", H2: "NNY", H3: "YYN", H4: "YYN"}),
    ) == [("A", H2, "b1", H1, "Nay"), ("B", H10, "b1", H1, "Nay")]


def test_heavy_bills_exclude_null_bill_ids(run):
    bill_ids = ["b1"] * 1995 + ["b2"] * 4 + ["b3"] + [None] * 500
    rows = ((H1, f"M{number}", bill_id) for number, bill_id in enumerate(bill_ids))
    ballots = records("vote_id legislator_id bill_id", *rows)
    actual = run(estimates.approx_heavy_bills, ballots=ballots)
    assert actual == [("b1", 1995, 2000), ("b2", 4, 2000)]


def test_agreement_counts_only_shared_yea_nay_votes_per_congress(run):
    ballots = cast({H1: "YYP", H2: "NY-", H3: " NY", "h1-118.2024": "NN", "odd": "YYY"})
    assert run(agreement.member_agreement, ballots=ballots) == [
        ("118", "A", "B", 1, 1, 1.0),
        ("119", "A", "B", 2, 1, 0.5),
        ("119", "B", "C", 1, 0, 0.0),
    ]


def test_closest_colleagues_require_ten_shared_roll_calls_and_break_ties_by_count(run):
    patterns = ["YYYY"] * 9 + ["NNN", "Y Y"]
    assert run(
        agreement.closest_cross_party_colleagues,
        legislators=records("id party", *zip("ABCD", "DRRR")),
        ballots=cast(
            {f"h{number}-119.2025": codes for number, codes in enumerate(patterns)}
        ),
    ) == [
        ("A", 1, "C", 11, 1.0),
        ("A", 2, "B", 10, 1.0),
        ("B", 1, "A", 10, 1.0),
        ("C", 1, "A", 11, 1.0),
    ]


def test_bill_families_link_transitively_without_matching_title_to_short_title(run):
    assert run(
        networks.bill_families,
        bills=records(
            "bill_id title short_title",
            ("b1", "Plant trees", ""),
            ("b2", " plant\t TREES", "Oak Act"),
            ("b3", "Fell trees", "oak act"),
            ("b4", "Oak Act", " "),
        ),
        vote_meta=records("vote_id bill_id", (H1, "b2"), (H2, "b3"), (H3, "b9")),
    ) == [
        ("b1", "b1", 3, 2),
        ("b2", "b1", 3, 2),
        ("b3", "b1", 3, 2),
        ("b4", "b4", 1, 0),
    ]
