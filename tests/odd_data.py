"""Generate a small legislative dataset with a high rate of edge cases.

All people, titles and malformed documents are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

ABSENT = object()
CONGRESSES = ["118", "119"]
# The second and third timestamps fall in New York's daylight-saving gap and overlap, respectively.
TIMESTAMPS = [
    datetime(2025, 1, 3),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 3, 31, 23, 30),
    datetime(2026, 1, 3),
    datetime(1969, 12, 31, 23, 0),
]
OFFSET_SECONDS = [
    0,
    0,
    0.5,
    3599.75,
    3600,
    3600.25,
    7200,
    86400,
    29 * 86400,
    30 * 86400,
]
CATEGORIES = ["passage"] * 4 + [
    "passage-suspension",
    "amendment",
    "cloture",
    "nomination",
]
CATEGORIES += ["procedural", "quorum", "leadership", "Passage", "ALL"]
RESULTS = [
    "Passed",
    "Amendment Agreed to",
    "Confirmed",
    "Failed",
    "passed",
    "Rejected",
    "",
]
NOMINEES = ["Alexandria Ash", "Alexandria Aspen", "alexandria", "Bo", "", "hr1-119"]
NOMINEES += ["😀" * 10 + "a", "😀" * 10 + "b", "～"]
TITLES = ["Tree Act", " tree\tACT\n", "Tree\u00a0Act", "É", "é", "", " ", "x" * 40_000]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all thirteen tables, keyed by table name."""
    generator = _DataGenerator(seed)
    db_tables = generator.database()
    return (
        db_tables
        | generator.download()
        | {"unchecked_rows": generator.unchecked_rows(db_tables)}
    )


class _DataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.people = [f"B{number:02}" for number in range(16)]
        self.voters = [
            f"S{p[1:]}" if n % 4 == 0 else p for n, p in enumerate(self.people)
        ]
        self.bills = [f"hr{number}-{c}" for c in CONGRESSES for number in range(1, 21)]
        self.amendments = [
            f"{h}amdt{n}-{c}" for h in "hs" for c in CONGRESSES for n in range(1, 9)
        ]

    def mostly(self, default, *alternatives, rate=0.12):
        return self.choice(alternatives) if self.random() < rate else default

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) + timedelta(seconds=self.choice(OFFSET_SECONDS))

    def sponsor(self) -> str | None:
        return self.mostly(self.choice(self.people), None, "stranger", "S04", "P000000")

    def bill(self) -> str | None:
        return self.choice(
            ["hr1-119", self.mostly(self.choice(self.bills), "s9-119", ""), None]
        )

    def database(self) -> dict[str, list[dict]]:
        vote_meta = self.roll_calls()
        return {
            "legislators": self.legislators(),
            "chamber_sessions": self.sessions(),
            "site_meta": [
                {"last_update": ts, "tz": "America/New_York"} for ts in TIMESTAMPS
            ],
            "bills": [self.stored_bill(bill_id) for bill_id in self.bills[2:-4]],
            "amendments": [
                self.stored_amendment(amdt_id) for amdt_id in self.amendments[::2]
            ],
            "vote_meta": vote_meta,
            "ballots": self.ballots(
                [row["vote_id"] for row in vote_meta] + ["h999-119.2025"]
            ),
        }

    def unchecked_rows(self, db_tables: dict[str, list[dict]]) -> list[dict]:
        """Derive unvalidated rows from stored ones, injecting nulls, duplicates and malformed rows.

        Most IDs get the same prefix, so foreign keys still resolve among the new rows.
        """

        def make_candidate(row: dict) -> dict:
            id_columns = (
                name for name, value in row.items() if name.endswith("id") and value
            )
            new_ids = {
                name: self.mostly(f"new{row[name]}", row[name]) for name in id_columns
            }
            new_row = (
                row
                | new_ids
                | {"session": self.randint(0, 30), "last_update": self.moment()}
            )
            return {
                name: self.mostly(value, None, rate=0.02)
                for name, value in new_row.items()
            }

        rows = [
            {table: make_candidate(row)}
            for table, records in db_tables.items()
            for row in records[:400]
        ]
        rows += self.sample(rows, 30)
        rows += [
            {},
            dict.fromkeys(db_tables, {}),
            {table: records[0] for table, records in db_tables.items()},
        ]
        return [
            row | {"row_id": n}
            for n, row in enumerate(self.sample(rows, len(rows)), -5)
        ]

    def legislators(self) -> list[dict]:
        ids = [*zip(self.voters, self.people), ("P000000", "P000000")]
        return [
            {
                "id": voter_id,
                "bioguide_id": bioguide_id,
                "lis_id": self.choice([None, voter_id, "S99"]),
                "name": f"Zoë {bioguide_id}",
                "term_type": "sen" if voter_id != bioguide_id else "rep",
                "state": self.choice(["QA", "QB", "QC"]),
                "district": "N/A",
                "party": "DRDRDRI-"[i % 8],
                "caucus": "DRDRDRDL"[i % 8],
            }
            for i, (voter_id, bioguide_id) in enumerate(ids)
        ]

    def sessions(self) -> list[dict]:
        periods = [
            (TIMESTAMPS[0], TIMESTAMPS[4]),
            (TIMESTAMPS[4], None),
            (TIMESTAMPS[1], TIMESTAMPS[3]),
        ]
        periods.append((TIMESTAMPS[2], TIMESTAMPS[0]))
        return [
            {
                "congress": "119",
                "chamber": chamber,
                "session": number,
                "party": self.choice("DRI"),
            }
            | {"start_date": start, "end_date": end}
            for chamber in "hs"
            for number, (start, end) in enumerate(periods)
        ]

    def stored_bill(self, bill_id: str) -> dict:
        number, congress = bill_id.removeprefix("hr").split("-")
        return {
            "bill_id": bill_id,
            "bill_type": "hr",
            "bill_number": number,
            "title": self.mostly(f"Title {int(number) // 2}", *TITLES, rate=0.4),
            "short_title": self.mostly(
                f"Title {(int(number) + 1) // 2}", None, *TITLES, rate=0.5
            ),
            "sponsor_id": self.sponsor(),
            "status": self.choice(
                ["REFERRED", "ENACTED:SIGNED", "enacted", "FAIL:A:B", ":", ""]
            ),
            "status_at": self.moment(),
            "congress": congress,
            "source_filename": "old",
        }

    def stored_amendment(self, amendment_id: str) -> dict:
        return {
            "amendment_id": amendment_id,
            "bill_id": self.bill(),
            "sponsor_id": self.choice([self.sponsor(), self.sponsor(), None]),
            "chamber": amendment_id[0],
            "purpose": self.choice([None, "", "More oaks."]),
            "congress": amendment_id[-3:],
            "source_filename": self.choice(["na", "old"]),
        }

    def roll_calls(self) -> list[dict]:
        ids = [
            f"{h}{n}-{c}.2025" for h in "hs" for c in CONGRESSES for n in range(1, 41)
        ]
        ids += [
            "nodash",
            "h1-x.2025",
            "h1-7.x-119.2025",
            "h2-119.a-119.b",
            "",
            "😀-119.",
            "～-119.",
        ]
        return [
            {
                "vote_id": vote_id,
                "vote_number": self.mostly(
                    i % 40 + 1, 0, -3, 16383, 16384, 40000, 2**31 - 1
                ),
                "bill_id": self.bill(),
                "chamber": self.mostly(
                    "s" if vote_id.startswith("s") else "h", "joint", "H"
                ),
                "date": self.moment(),
                "result": self.choice(RESULTS),
                "category": self.choice(CATEGORIES),
                "nomination_title": self.mostly(None, *NOMINEES, rate=0.6),
                "amendment_id": self.mostly(
                    None, *self.amendments[:8], "hr1-119", rate=0.3
                ),
                "source_filename": "old",
            }
            for i, vote_id in enumerate(ids)
        ]

    def ballots(self, vote_ids: list[str]) -> list[dict]:
        rows = []
        for vote_id in vote_ids:
            turnout = self.mostly(0.97, 0, 0.1, 0.6)
            bill_id = self.bill()
            party_positions = self.choices(["Yea", "Nay"], k=2)
            for i, voter_id in enumerate(
                [*self.voters, "B04", "", "😀", "～ a", "P000000"]
            ):
                position = self.mostly(
                    party_positions[i % 2], "Yea", "Nay", "Present", "yea", "Guilty"
                )
                position = self.mostly(
                    position, "Not Voting", rate=0.75 if i > 13 else 0.05
                )
                if self.random() < turnout:
                    rows.append(
                        {
                            "vote_id": vote_id,
                            "legislator_id": voter_id,
                            "position": position,
                        }
                        | {
                            "original_position": position,
                            "bill_id": self.mostly(bill_id, None, ""),
                        }
                    )
        self.shuffle(rows)
        return rows

    def download(self) -> dict[str, list[dict]]:
        people = [
            *self.people,
            "B03",
            "P000000",
            *(f"X{number}" for number in range(60)),
        ]
        vote_keys = [(h, n, c) for h in "hs" for c in CONGRESSES for n in range(25, 55)]
        list_names = ["current", "historical", "historical", "other"]
        return {
            "roster": [
                {"list_name": self.choice(list_names), "body": self.person(p)}
                for p in people
            ],
            "session_entries": self.session_entries(),
            "bill_files": self.files(self.bill_file, self.bills),
            "amendment_files": self.files(
                self.amendment_file, self.sample(self.amendments, 22)
            ),
            "vote_files": self.files(self.vote_file, vote_keys),
        }

    def files(self, make_file, keys: list) -> list[dict]:
        bodies = {}
        for key in keys + self.choices(keys[2:], k=len(keys) // 3):
            path, document = make_file(key)
            if path in bodies:
                variants = [
                    "/old/data.json",
                    " copy/data.json",
                    "r/data.json",
                    "é/data.json",
                ]
                variants = [
                    path.replace("/data.json", suffix)
                    for suffix in [*variants, "/data.xml"]
                ]
                path = self.choice([*variants, f"misc{path}", f"119{path[3:]}"])
            bodies[path] = self.body(document)
        return [
            {"path": p, "body": b, "modified_at": self.moment()}
            for p, b in bodies.items()
        ]

    def body(self, document: dict, rate: float = 0.08) -> str:
        text = json.dumps(
            _drop_absent_fields(document), indent=2, ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[:-9],
            f"{text} x",
            text + "}",
            text + text,
            f"[{text}]",
            json.dumps(text),
        ]
        return self.mostly(f" {text}\n", *malformed, "null", "\n", "7", "{}", rate=rate)

    def field(self, value, *alternatives):
        return self.mostly(
            value, None, ABSENT, *alternatives, rate=0.02 + 0.01 * len(alternatives)
        )

    def time_text(self):
        timestamp = self.moment().isoformat()
        valid = timestamp + self.choice(["", "Z", "-05:00", "+05:30", "-0400"])
        return self.field(
            self.mostly(valid, timestamp[:10]), "", "unknown", "2025-02-30", "2025"
        )

    def person(self, bioguide_id: str) -> str:
        field = self.field if bioguide_id.startswith("X") else lambda value, *_: value
        terms = [
            {
                "type": field("sen" if bioguide_id not in self.voters else "rep"),
                "start": self.field(
                    self.choice(["2019-01-03", "2025-03-09"]), "2019-02-30"
                ),
                "end": field(
                    self.choice(["2025-03-31", "2027-13-45"]),
                    "2009-12-31",
                    "soon",
                    2030,
                ),
                "state": field("QA"),
                "district": self.choice([0, ABSENT, field(7)]),
                "party": field(
                    self.choice(["Democrat", "Republican", "democrat", "Whig"]), ""
                ),
                "caucus": field(self.mostly(ABSENT, "😀 Club"), ""),
            }
            for _ in range(self.randint(1, 5))
        ]
        person = {
            "id": field(
                {"bioguide": field(bioguide_id), "lis": field(f"S{bioguide_id[1:]}")},
                "id",
            ),
            "name": {"official_full": self.choice(["Al B", "", None])}
            | {"first": field("Al", ""), "last": self.choice(["Ash", ABSENT])},
            "terms": field(terms, [], [*terms, None], [*terms, "x"], {}, "x"),
        }
        return self.body(person, 0.15 if bioguide_id.startswith("X") else 0)

    def session_entries(self) -> list[dict]:
        valid_entry = {"congress": "119", "chamber": "h", "session": 1, "party": "R"}
        valid_entry |= {
            "start_date": "2025-01-03",
            "end_date": "2026-01-02T19:00:00-05:00",
        }
        variants = [
            {},
            {"party": None},
            {"session": 2, "party": "D", "start_date": "2026-01-03", "end_date": None},
            {"chamber": "s", "start_date": "2025-03-09T02:30:00", "end_date": None},
            {"chamber": "s", "session": 2},
            {"chamber": "s", "session": 2},
            {"session": 3, "end_date": "2026-13-01"},
            {"session": 4, "end_date": ""},
            {"session": None},
        ]
        return [valid_entry | variant for variant in variants] + [{}]

    def bill_file(self, bill_id: str) -> tuple[str, dict]:
        bill = self.stored_bill(bill_id)
        amendments = [
            {"amendment_id": amdt_id}
            for amdt_id in self.sample([*self.amendments, "odd"], 3)
        ]
        return f"{bill['congress']}/bills/hr/hr{bill['bill_number']}/data.json", {
            "bill_id": self.field(bill_id),
            "bill_type": self.field("hr"),
            "number": self.field(int(bill["bill_number"]), bill["bill_number"]),
            "congress": self.field(bill["congress"]),
            "official_title": self.field(bill["title"]),
            "short_title": bill["short_title"],
            "sponsor": self.field({"bioguide_id": bill["sponsor_id"]}, {}, "", []),
            "status": self.field(bill["status"]),
            "status_at": self.time_text(),
            "amendments": self.field(amendments, [], [None, "x", *amendments, {}], "x"),
            "extra": self.choice([1.5, True, 10**30, "7", [], None]),
        }

    def amendment_file(self, amendment_id: str) -> tuple[str, dict]:
        name, congress = amendment_id.split("-")
        return f"{congress}/amendments/{name[:5]}/{name}/data.json", {
            "amendment_id": self.field(amendment_id),
            "amends_bill": self.field({"bill_id": self.bill()}, {}, "hr1-119"),
            "sponsor": self.field(
                {"bioguide_id": self.sponsor()}, {"name": "A committee"}, 3
            ),
            "chamber": self.field(name[0]),
            "purpose": self.choice([None, "", 'More "oaks".']),
            "congress": self.field(int(congress)),
        }

    def vote_file(self, vote_key: tuple[str, int, str]) -> tuple[str, dict]:
        chamber, number, congress = vote_key
        responses = [
            "Yea",
            "No",
            "Aye",
            "Not Voting",
            "Johnson (LA)",
            "Jeffries",
            "Emmer",
            "aye",
        ]
        votes = {response: [] for response in self.sample(responses, 4)}
        edge_cases = self.mostly(
            [], [None, "VP", {}], [{"id": "B04"}, {"id": "S99"}, [1]], rate=0.3
        )
        duplicates = self.mostly([], self.voters[:5], rate=0.3)
        for entry in [
            *({"id": v} for v in self.sample(self.voters, 12) + duplicates),
            *edge_cases,
        ]:
            votes[self.choice(list(votes))].append(entry)
        votes |= self.mostly(
            {}, {"Present": None}, {"Present": '[{"id": "B01"}]'}, {"": 3}
        )
        amendment_type = self.choice(["h-bill", "h-bill", "h", "s", "en-bloc"])
        amendment_number = self.field(
            self.choice([0, 1, 2, "3", 4]), -1, 1.5, 10**12, "x"
        )
        bill = {
            "type": "hr",
            "number": self.field(self.randint(1, 22)),
            "congress": 119,
        }
        return f"{congress}/votes/2025/{chamber}{number}/data.json", {
            "vote_id": self.field(f"{chamber}{number}-{congress}.2025"),
            "number": self.field(number, str(number), "x", 2**31),
            "congress": self.field(int(congress), f"misc{congress}"),
            "chamber": self.field(chamber, "joint", "H"),
            "date": self.time_text(),
            "result_text": self.field(self.choice(RESULTS)),
            "category": self.field(self.choice(CATEGORIES), "\u00a0 a b\u2003\n", " "),
            "bill": self.field(bill, {}, "hr1"),
            "amendment": self.choice(
                [ABSENT, {"type": amendment_type, "number": amendment_number}]
            ),
            "nomination": self.choice([ABSENT, None, {"title": self.choice(NOMINEES)}]),
            "votes": self.field(votes, {}, [], ""),
        }


def _drop_absent_fields(value):
    if isinstance(value, dict):
        return {
            key: _drop_absent_fields(item)
            for key, item in value.items()
            if item is not ABSENT
        }
    return list(map(_drop_absent_fields, value)) if isinstance(value, list) else value
