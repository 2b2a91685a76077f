"""A small synthetic download with hand-computed expected results. All people are fictional."""


def person(bioguide_id: str, name: dict, *terms: dict, lis: str | None = None) -> dict:
    return {
        "id": {"bioguide": bioguide_id, "lis": lis},
        "name": name,
        "terms": list(terms),
    }


def term(term_type: str, end: str, **fields) -> dict:
    return {"type": term_type, "end": end, "state": "QA", **fields}


def session(chamber: str, number: int, party: str) -> dict:
    start, end = [("2025-01-03", "2026-01-03"), ("2026-01-03", None)][number - 1]
    key = {"congress": "119", "chamber": chamber, "session": number}
    return key | {"party": party, "start_date": start, "end_date": end}


def amendment(name: str, sponsor: dict) -> dict:
    body = {
        "amendment_id": f"{name}-119",
        "congress": 119,
        "chamber": name[0],
        "sponsor": sponsor,
    }
    path = f"119/amendments/{name[:5]}/{name}/data.json"
    return {path: body | {"amends_bill": {"bill_id": "hr1-119"}}}


def vote_path(name: str) -> str:
    return f"119/votes/2025/{name}/data.json"


def vote(name: str, date: str, category: str, votes: dict, **fields) -> dict:
    voters = {
        position: [
            voter_id if voter_id == "VP" else {"id": voter_id}
            for voter_id in voter_ids.split()
        ]
        for position, voter_ids in votes.items()
    }
    body = {"vote_id": f"{name}-119.2025", "number": int(name[1:]), "chamber": name[0]}
    body |= {
        "congress": 119,
        "date": date,
        "result_text": "Passed",
        "category": category,
    }
    return {vote_path(name): body | {"result": "unused", "votes": voters} | fields}


def files() -> dict:
    """Return a mapping of file paths to their contents."""
    hr1 = {"type": "hr", "number": 1, "congress": 119}
    s99 = {"type": "s", "number": 99, "congress": 119}
    ash_nomination = {"title": "Alexandria Ash"}
    march_timestamp = "2025-03-01T10:00:00-05:00"
    return {
        "legislators.json": [
            person(
                "A000001",
                {"official_full": "Ada Alder"},
                term("rep", "2009-01-03", district=0, party="Republican"),
                term("rep", "2027-01-03", district=0, party="Democrat"),
            ),
            person(
                "B000002",
                {"first": "Bo", "last": "Birch"},
                term("sen", "2031-01-03", party="Independent", caucus="Democrat"),
                lis="S002",
            ),
            person(
                "C000003",
                {"official_full": "", "first": "Cy", "last": "Cedar"},
                term(
                    "rep",
                    "2010-01-01",
                    district=3,
                    party="Libertarian",
                    caucus="Liberty",
                ),
            ),
            person("D000004", {"last": "Too Early"}, term("rep", "2009-12-31")),
            person("E000005", {"last": "No End"}, {"type": "rep", "state": "QA"}),
            person(
                "F000006", {"last": "Null Party"}, term("rep", "2027-01-03", party=None)
            ),
            person(
                "G000007",
                {"official_full": "Gil Gum"},
                term("sen", "2029-01-03"),
                lis="S007",
            ),
            person(
                "H000008",
                {"official_full": "Hal Hazel"},
                term("rep", "2027-01-03", district=12, party="Republican"),
            ),
        ],
        "congress.json": [
            session("h", 1, "R"),
            session("h", 2, "D"),
            session("s", 1, "R"),
            session("s", 2, "R"),
        ],
        "119/bills/hr/hr1/data.json": {
            "bill_id": "hr1-119",
            "bill_type": "hr",
            "number": "1",
            "congress": "119",
            "official_title": "To plant trees.",
            "sponsor": {"bioguide_id": "A000001"},
            "status": "REFERRED",
            "status_at": "2025-01-10",
            "amendments": [
                {"amendment_id": "hamdt9-119"},
                {"amendment_id": "hamdt5-119"},
            ],
        },
        **amendment("hamdt5", {"name": "A committee"}),
        **amendment("samdt7", {"bioguide_id": "B000002"}),
        **vote(
            "h1",
            "2025-01-03T12:00:00-05:00",
            "leadership",
            {"Johnson (LA)": "H000008", "Jeffries": "A000001", "Emmer": "C000003"},
        ),
        **vote(
            "h2",
            "2025-02-01T10:00:00-05:00",
            "amendment",
            {"Aye": "A000001", "No": "H000008", "Present": ""},
            bill=hr1,
            amendment={"type": "h-bill", "number": 1},
        ),
        **vote(
            "h3",
            "2025-02-02",
            "amendment",
            {},
            bill=hr1,
            amendment={"type": "h-bill", "number": 2},
        ),
        **vote(
            "h4", march_timestamp, "\tpassage \n", {"Not Voting": "C000003"}, bill=hr1
        ),
        **vote("h5", "2026-01-02T19:00:00-05:00", "quorum", {}, bill={}),
        **vote(
            "s1",
            march_timestamp,
            "amendment",
            {"Yea": "S002 VP", "Nay": "S007"},
            bill=hr1,
            amendment={"type": "s", "number": 7},
        ),
        **vote(
            "s2", "2025-04-01", "cloture", {"Guilty": "S007"}, nomination=ash_nomination
        ),
        **vote(
            "s3",
            "2025-04-02",
            "nomination",
            {},
            nomination={"title": "Alexandria Aspen"},
        ),
        **vote("s4", "2025-05-01", "cloture", {}, bill=s99),
    }
