"""Tests for reports on a small synthetic legislature, with hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from hemicycle.reports import attendance, bills, eligibility, parties, sponsors
from tests.support import records, rows_of, write_tables

START = datetime(2025, 3, 1, 23, 30)
ONE_HOUR_LATER = START + timedelta(hours=1)
JUST_OVER_TWO_HOURS_LATER = ONE_HOUR_LATER + timedelta(hours=1, microseconds=1)
DAY_30 = datetime(2025, 3, 30)
DAY_31 = datetime(2025, 3, 31)
H1, H2, H3, H4, H5, S1, S2 = (
    f"{name}-119.2025" for name in "h1 h2 h3 h4 h5 s1 s2".split()
)

MEMBERS = {"D1": "QA", "D2": "QB", "R1": "QA", "R2": "QB"}
POSITIONS = {"Y": "Yea", "N": "Nay", "-": "Not Voting", "P": "Present"}
# Fields: date, bill ID, amendment ID, category, result, and one position code per member with a ballot.
ROLL_CALLS = {
    H1: (START, "b1", "a1", "amendment", "Rejected", "YYNN"),
    H2: (ONE_HOUR_LATER, "b1", "a1", "amendment", "Agreed to", "YNN-"),
    H3: (JUST_OVER_TWO_HOURS_LATER, "b1", None, "passage", "Passed", "YYY-"),
    H4: (DAY_30, "b2", None, "passage", "Failed", "NPY "),
    H5: (DAY_31, None, None, "quorum", "Passed", "PPP-"),
    S1: (JUST_OVER_TWO_HOURS_LATER, "b1", None, "passage", "Failed", ""),
    S2: (
        JUST_OVER_TWO_HOURS_LATER + timedelta(seconds=9.9),
        "b1",
        None,
        "passage",
        "Passed",
        "",
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    terms_by_member = {
        "D1": [
            ("2025-01-03", "2025-03-02", "Whig"),
            ("2025-03-02", "2027-01-03", "Democrat"),
        ],
        "D2": [("2025-03-02", "2027-01-03", "Democrat")],
        "R1": [("2025-01-03", "2025-03-30", "Republican")],
        "R2": [("2025-01-03", "2025-03-31", "Republican")] * 2,
    }
    roster_entries = (
        {"id": {"bioguide": name}, "terms": records("start end party type", *term_rows)}
        for name, terms in terms_by_member.items()
        for term_rows in [[(*term, "rep") for term in terms]]
    )
    return write_tables(
        tmp_path_factory.mktemp("legislature"),
        roster=[
            {"list_name": "current", "body": json.dumps(entry)}
            for entry in roster_entries
        ],
        legislators=records(
            "id bioguide_id name party caucus state",
            *(
                (name, name, name, name[0], name[0], state)
                for name, state in MEMBERS.items()
            ),
        ),
        chamber_sessions=records(
            "congress chamber session party start_date end_date",
            ("119", "h", 1, "R", START, DAY_30),
            ("119", "h", 2, "D", DAY_30, None),
        ),
        bills=records(
            "bill_id congress bill_type sponsor_id status",
            ("b1", "119", "hr", "D1", "ENACTED:SIGNED"),
            ("b2", "119", "hr", None, "FAIL:HOUSE"),
            ("b3", "119", "hr", "D2", "REFERRED"),
        ),
        amendments=records(
            "amendment_id bill_id sponsor_id source_filename congress chamber",
            ("a1", "b1", "R1", "x", "119", "h"),
            ("a2", "b1", "D2", "x", "119", "h"),
            ("a3", "b2", "D2", "x", "119", "h"),
            ("a4", "b1", "P000000", "na", "119", "h"),
        ),
        vote_meta=records(
            "vote_id chamber date bill_id amendment_id category result",
            *((vote_id, vote_id[0], *fields) for vote_id, fields in ROLL_CALLS.items()),
        ),
        ballots=[
            {
                "vote_id": vote_id,
                "legislator_id": member,
                "position": POSITIONS[position_code],
            }
            for vote_id, fields in ROLL_CALLS.items()
            for member, position_code in zip(MEMBERS, fields[-1].rstrip())
        ],
    )


def test_vote_series_splits_only_when_gap_exceeds_one_hour(spark, folder):
    assert rows_of(bills.vote_series(spark, folder).filter("chamber = 'h'")) == [
        ("b1", "h", START, ONE_HOUR_LATER, 2, 1),
        ("b1", "h", JUST_OVER_TWO_HOURS_LATER, JUST_OVER_TWO_HOURS_LATER, 1, 0),
        ("b2", "h", DAY_30, DAY_30, 1, 0),
    ]


def test_second_chamber_wait_requires_strictly_later_vote(spark, folder):
    assert rows_of(bills.second_chamber_wait(spark, folder)) == [
        (H3, "b1", "h", S2, "Passed", 9),
        (S2, "b1", "s", None, None, None),
    ]


def test_bill_vote_timeline_breaks_ties_by_vote_id(spark, folder):
    assert rows_of(bills.bill_vote_timeline(spark, folder)) == [
        (H1, "b1", 1, None, None, 0),
        (H2, "b1", 2, H1, 3600, 0),
        (H3, "b1", 3, H2, 3600, 0),
        (H4, "b2", 1, None, None, 0),
        (S1, "b1", 4, H3, 0, 1),
        (S2, "b1", 5, S1, 9, 1),
    ]


def test_bill_progress_counts_voted_bills_once_and_keeps_unsponsored_bills(
    spark, folder
):
    assert rows_of(
        bills.bill_progress(spark, folder).drop("congress", "bill_type")
    ) == [
        ("D", "ENACTED", 1, 1, 0.5),
        ("D", "REFERRED", 1, 0, 0.5),
        ("unknown", "FAIL", 1, 1, 1),
    ]


def test_rolling_attendance_uses_thirty_day_window(spark, folder):
    assert rows_of(
        attendance.rolling_attendance(spark, folder).filter("legislator_id = 'R2'")
    ) == [
        ("R2", date(2025, 3, 1), 1, 0, 0),
        ("R2", date(2025, 3, 2), 3, 2, 2 / 3),
        ("R2", date(2025, 3, 31), 3, 3, 1),
    ]


def test_missing_ballot_does_not_end_absence_streak(spark, folder):
    assert rows_of(attendance.absence_streaks(spark, folder)) == [
        ("R2", H2, H5, ONE_HOUR_LATER, DAY_31, 3)
    ]


def test_member_attendance_assigns_same_rank_to_ties(spark, folder):
    ranked_df = attendance.member_attendance(spark, folder)
    assert rows_of(ranked_df, "name", "ballot_count", "missed", "missed_rank") == [
        *((name, 5, 0, 2) for name in ("D1", "D2", "R1")),
        ("R2", 4, 3, 1),
    ]


def test_tied_party_has_no_majority_position(spark, folder):
    assert rows_of(parties.party_line_votes(spark, folder)) == [
        (H1, 2, 0, 0, 2, "party_line"),
        (H2, 1, 1, 0, 1, "undecided"),
        (H3, 2, 0, 1, 0, "bipartisan"),
        (H4, 0, 1, 1, 0, "party_line"),
    ]
    unity_rows = rows_of(
        parties.member_party_unity(spark, folder), "legislator_id", "party_votes"
    )
    assert unity_rows == [("D1", 2), ("D2", 1), ("R1", 2), ("R2", 1)]


def test_party_cohesion_and_delegation_splits_require_two_ballots(spark, folder):
    assert rows_of(parties.party_cohesion(spark, folder)) == [
        ("h", "2025-03", "D", 3, 2, 2 / 3),
        ("h", "2025-03", "R", 1, 1, 1),
    ]
    assert rows_of(parties.delegation_splits(spark, folder)) == [
        ("119", "h", "QA", 4, 3, 0.75),
        ("119", "h", "QB", 1, 1, 1),
    ]


def test_roll_call_on_session_boundary_counts_in_both_sessions(spark, folder):
    assert rows_of(parties.majority_defeats(spark, folder)) == [
        ("119", "h", 1, "R", 4, 1, 1),
        ("119", "h", 2, "D", 2, 0, 0),
    ]


def test_sponsor_party_support_counts_only_latest_roll_calls_with_sponsor(
    spark, folder
):
    assert parties.member_sponsor_party_support(spark, folder).isEmpty()


def test_latest_roll_call_determines_amendment_outcome(spark, folder):
    assert rows_of(
        sponsors.amendment_outcomes(spark, folder).drop("congress", "chamber")
    ) == [
        ("other_party", 1, 1, 1),
        ("placeholder", 1, 0, 0),
        ("same_party", 1, 0, 0),
        ("unknown", 1, 0, 0),
    ]


def test_amendment_vote_is_not_attributed_to_bill_sponsor(spark, folder):
    assert rows_of(sponsors.sponsor_scorecard(spark, folder).drop("name", "party")) == [
        ("D1", 1, 1, 0, 3, 2),
        ("D2", 1, 0, 2, 0, 0),
        ("R1", 0, 0, 1, 2, 1),
        ("R2", 0, 0, 0, 0, 0),
    ]


def test_sponsor_party_uses_later_term_on_boundary_date(spark, folder):
    actual = rows_of(
        sponsors.sponsor_party_on_vote_day(spark, folder), "vote_id", "party_on_day"
    )
    assert actual == [(H1, "R"), (H2, "R"), (H3, "D"), (S1, "D"), (S2, "D")]


def test_term_start_and_end_dates_are_inclusive(spark, folder):
    assert rows_of(
        eligibility.ballot_eligibility(spark, folder).drop("chamber", "date")
    ) == [
        (H1, "D2", "out_of_term"),
        (H4, "R2", "no_ballot"),
        (H5, "R1", "out_of_term"),
    ]
