"""Tests for importing unchecked rows. All rows and constraint violations are synthetic."""

from collections import Counter
from datetime import datetime

from hemicycle.jobs.admit import REJECTED_ROWS, admit_unchecked_rows
from hemicycle.reports.audits import constraint_audit
from hemicycle.reports.bills import ballots_on_bills
from hemicycle.sources.database import Database
from hemicycle.tables import ALL_TABLES, BALLOTS
from tests.support import rows_of, write_tables


def brute_force(
    tables: dict[str, list[dict]],
) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Return the expected validation results and table contents after the import."""
    unchecked_rows = tables["unchecked_rows"]
    results = {}
    final_tables = {}
    for table in ALL_TABLES:
        existing_rows = tables[table.name]
        rows = {
            rec["row_id"]: rec[table.name]
            for rec in unchecked_rows
            if table.name in rec
        }
        final_tables[table.name] = list(existing_rows)
        for row_id, row in rows.items():
            reasons = {
                f"null:{name}" for name in table.required if row.get(name) is None
            }
            for key in table.unique_keys:
                if None not in (values := [*map(row.get, key)]):
                    if (
                        sum([*map(other.get, key)] == values for other in rows.values())
                        > 1
                    ):
                        reasons.add("repeated_key")
                    if any([*map(other.get, key)] == values for other in existing_rows):
                        reasons.add("stored_key")
            root_row_ids = []
            for fk in table.foreign_keys:
                value, parent_name = row.get(fk.column), fk.parent.name
                if value not in (
                    None,
                    *(r[fk.parent_column] for r in final_tables[parent_name]),
                ):
                    reasons.add(f"orphan:{fk.column}")
                    root_row_ids += [
                        results[rec["row_id"], parent_name][-1]
                        for rec in unchecked_rows
                        if rec.get(parent_name, {}).get(fk.parent_column) == value
                    ]
            rejection = (
                False,
                ",".join(sorted(reasons)),
                min(root_row_ids, default=row_id),
            )
            results[row_id, table.name] = rejection if reasons else (True, None, None)
            final_tables[table.name] += [] if reasons else [row]
    return sorted((*key, *result) for key, result in results.items()), final_tables


def test_edge_case_rows_match_brute_force(spark, odd, odd_rows):
    database = Database(spark, odd).branch()
    expected_results, final_tables = brute_force(odd_rows)
    assert rows_of(admit_unchecked_rows(spark, odd, database)) == expected_results
    for table in ALL_TABLES:
        expected = Counter(
            tuple(map(row.get, table.columns)) for row in final_tables[table.name]
        )
        assert Counter(rows_of(database.read(table))) == expected
        assert len(final_tables[table.name]) > len(odd_rows[table.name])
    bill_ballots = [
        row for row in final_tables["ballots"] if row["bill_id"] is not None
    ]
    columns = "vote_id", "legislator_id", "bill_id"
    expected = sorted(tuple(map(row.get, columns)) for row in bill_ballots)
    assert rows_of(ballots_on_bills(database), *columns) == expected


def test_rejection_cascades_to_child_rows_until_root_row_is_fixed(
    spark, location, tmp_path
):
    blanks = dict.fromkeys(
        (name for table in ALL_TABLES for name in table.required), ""
    )
    base = blanks | {"date": datetime(2025, 7, 1), "status_at": datetime(2025, 7, 1)}
    member = base | {
        "id": "S009",
        "bioguide_id": "N000009",
        "name": None,
        "party": None,
    }
    ballot = base | {"vote_id": "s9-119.2025", "legislator_id": "S002"}
    roll_call = base | {
        "vote_id": "s9-119.2025",
        "vote_number": 9,
        "amendment_id": "samdt9-119",
    }
    rows = [
        {"row_id": 1, "ballots": ballot},
        {"row_id": 2, "vote_meta": roll_call},
        {
            "row_id": 3,
            "amendments": base | {"amendment_id": "samdt9-119", "bill_id": "s9-119"},
        },
        {"row_id": 4, "bills": base | {"bill_id": "s9-119", "sponsor_id": "N000009"}},
        {"row_id": 5, "legislators": member},
        {"row_id": 6, "ballots": ballot | {"vote_id": "s1-119.2025"}},
        {"row_id": 7, "ballots": ballot | {"vote_id": "s2-119.2025"}},
        {
            "row_id": 8,
            "ballots": ballot | {"vote_id": "S2-119.2025", "legislator_id": "S002 "},
        },
    ]
    columns = "row_id", "reasons", "root_row_id"
    input_dir = write_tables(tmp_path / "first", unchecked_rows=rows)
    assert rows_of(admit_unchecked_rows(spark, input_dir, location), *columns) == [
        (1, "orphan:vote_id", 5),
        (2, "orphan:amendment_id", 5),
        (3, "orphan:bill_id", 5),
        (4, "orphan:sponsor_id", 5),
        (5, "null:name,null:party", 5),
        (6, "stored_key", 6),
        (7, None, None),
        (8, "orphan:legislator_id,orphan:vote_id", 8),
    ]
    database = Database(spark, location)
    quarantine = database.read(REJECTED_ROWS).filter("table_name = 'legislators'")
    assert rows_of(quarantine, "legislators.id", "reasons") == [
        ("S009", "null:name,null:party")
    ]

    member |= {"name": "Nia Nut", "party": "D"}
    rerun_df = admit_unchecked_rows(
        spark, write_tables(tmp_path, unchecked_rows=rows), location
    )
    assert rows_of(rerun_df.filter("NOT admitted"), "row_id") == [(6,), (7,), (8,)]
    assert database.read(BALLOTS).count() == 9 + 2
    assert set(rows_of(constraint_audit(spark, location), "violations")) == {(0,)}
