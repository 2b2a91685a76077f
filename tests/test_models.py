"""Test estimates and models against brute force, synthetic ground truth and held-out data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hemicycle.models import forecasts, networks, similarity, spatial, trajectories
from hemicycle.models.kernels import unpack_ballots
from hemicycle.reports import audits, estimates
from tests.support import connect, query, rows_of, write_tables

YEA_NAY_BALLOTS_SQL = r"""
    SELECT vote_id, legislator_id, position, if(position = 'Yea', 1, -1) AS sign, b.bill_id, party,
        chamber, category, nullif(regexp_extract(vote_id, '-(\d+)\.', 1), '') AS congress
    FROM ballots b LEFT JOIN vote_meta USING (vote_id) LEFT JOIN legislators ON id = legislator_id
    WHERE position IN ('Yea', 'Nay')"""


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Return the sample or edge-case dataset, forcing the large-data code paths for the latter."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def read_yea_nay_ballots(folder: str) -> pd.DataFrame:
    cursor = connect(folder).execute(YEA_NAY_BALLOTS_SQL)
    columns = [column[0] for column in cursor.description]
    return pd.DataFrame(cursor.fetchall(), columns=columns)


def iter_vote_matrices(folder: str):
    for group_key, ballots in read_yea_nay_ballots(folder).groupby(
        ["congress", "chamber"]
    ):
        yield group_key, ballots.pivot(
            index="vote_id", columns="legislator_id", values="sign"
        )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_approx_distinct_bill_counts_are_within_error_bound(spark, folder):
    yeas = (
        read_yea_nay_ballots(folder)
        .query("sign == 1")
        .dropna(subset=["bill_id", "congress"])
    )
    grouped = pd.concat([yeas, yeas.assign(congress="ALL")]).groupby(
        ["legislator_id", "congress"]
    )
    exact = grouped["bill_id"].agg(["size", "nunique"])
    actual = estimates.approx_bills_supported(spark, folder).toPandas()
    actual = actual.set_index(["legislator_id", "congress"]).sort_index()
    assert actual["yea_ballots"].to_dict() == exact["size"].to_dict()
    error = (actual["bills_estimate"] - exact["nunique"]).abs()
    assert (error <= np.maximum(0.05 * exact["nunique"], 2)).all()


def test_approx_margin_quantiles_are_within_rank_error_bound(spark, folder):
    margins = (
        read_yea_nay_ballots(folder)
        .groupby(["chamber", "category", "vote_id"])["sign"]
        .mean()
        .abs()
    )
    rows = rows_of(estimates.approx_margin_quantiles(spark, folder))
    assert len(rows) == 5 * margins.groupby(level=[0, 1]).ngroups
    for chamber, category, percentile, count, estimate in rows:
        sorted_margins = np.sort(margins[chamber, category])
        ranks = np.flatnonzero(np.isclose(sorted_margins, estimate)) + 1
        assert count == len(sorted_margins)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.01 * count + 1


def test_ideal_points_are_leading_singular_vectors(spark, folder):
    actual = (
        spatial.ideal_points(spark, folder).toPandas().groupby(["congress", "chamber"])
    )
    republican_ids = set(
        read_yea_nay_ballots(folder).query("party == 'R'")["legislator_id"]
    )
    assert actual.ngroups == len(list(iter_vote_matrices(folder)))
    for group_key, votes in iter_vote_matrices(folder):
        members = actual.get_group(group_key).set_index("legislator_id").sort_index()
        assert members["votes_cast"].to_dict() == votes.count().to_dict()
        centred = votes.sub(votes.mean(axis=1), axis=0).fillna(0)
        _, singular_values, vt = np.linalg.svd(centred)
        expected = vt[0] * np.sign(vt[0] @ members["score"]) * (singular_values[0] > 0)
        assert np.linalg.norm(members["score"]) == pytest.approx(
            float(singular_values[0] > 0)
        )
        assert members["score"].to_numpy() == pytest.approx(expected, abs=1e-6)
        assert members["score"][members.index.isin(republican_ids)].sum() >= -1e-12


def test_sponsor_influence_matches_exact_pagerank(spark, folder):
    nodes = [
        node
        for (node,) in query(folder, "SELECT id FROM legislators WHERE id <> 'P000000'")
    ]
    weights = pd.DataFrame(0, sorted(nodes), sorted(nodes))
    yea_counts_sql = """
        SELECT legislator_id, l.id, count(*) FROM ballots JOIN vote_meta v USING (vote_id)
        LEFT JOIN bills b ON b.bill_id = v.bill_id LEFT JOIN amendments a USING (amendment_id)
        JOIN legislators l ON bioguide_id = if(amendment_id IS NULL, b.sponsor_id, a.sponsor_id)
        WHERE position = 'Yea' AND legislator_id <> l.id GROUP BY ALL"""
    for voter, sponsor, count in query(folder, yea_counts_sql):
        if voter in weights and sponsor in weights:
            weights.at[voter, sponsor] = count
    n_nodes = len(nodes)
    transition = weights.div(weights.sum(axis=1), axis=0).fillna(1 / n_nodes)
    exact = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    ids, yeas_received, influence = zip(
        *rows_of(networks.sponsor_influence(spark, folder))
    )
    assert dict(zip(ids, yeas_received)) == weights.sum().to_dict()
    assert influence == pytest.approx(exact, rel=1e-5)


@pytest.mark.parametrize("block_size, slack, share", [(1024, 1e-9, 1), (16, 0.05, 0.9)])
def test_similar_roll_calls_approximate_nearest_neighbors(
    spark, folder, block_size, slack, share
):
    actual = similarity.approx_similar_roll_calls(spark, folder, block_size).toPandas()
    actual, errors = actual.set_index("vote_id"), []
    for _, votes in iter_vote_matrices(folder):
        patterns = {
            vote_id: set(row.dropna().items()) for vote_id, row in votes.iterrows()
        }
        patterns = {
            key: patterns[key] for key in votes.index[votes.nunique(axis=1) == 2]
        }
        for vote_id, a in patterns.items():
            scores = {
                key: len(a & b) / len(a | b)
                for key, b in patterns.items()
                if key != vote_id
            }
            if scores:
                assert (
                    actual.at[vote_id, "similarity"]
                    == scores[actual.at[vote_id, "neighbor_id"]]
                )
                errors.append(max(scores.values()) - actual.at[vote_id, "similarity"])
    assert len(actual) == len(errors)
    assert np.mean(np.array(errors) <= slack) >= share


def test_coalitions_are_compact_clusters(spark, folder):
    actual = (
        similarity.roll_call_coalitions(spark, folder).toPandas().sort_values("vote_id")
    )
    support = (
        read_yea_nay_ballots(folder)
        .pivot_table("sign", "vote_id", "party")[["D", "R"]]
        .dropna()
        + 1
    ) / 2
    points, centers = (
        actual.filter(like=suffix).to_numpy() for suffix in ("_support", "_center")
    )
    means = actual.groupby("cluster_id")[["d_support", "r_support"]].transform("mean")
    assert points == pytest.approx(support.to_numpy())
    assert centers == pytest.approx(means.to_numpy())
    assert set(actual["cluster_id"]) <= set(range(6))
    assigned_sq_dist = ((points - centers) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points[:, None] - np.unique(centers, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    assert np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.99


def test_held_out_accuracy(spark, sample):
    outcomes = forecasts.predict_roll_call_outcome(spark, sample).toPandas()
    assert area_under_curve(outcomes["carried"], outcomes["probability"]) >= 0.7
    bills = forecasts.predict_floor_vote(spark, sample).toPandas()
    assert area_under_curve(bills["voted"], bills["probability"]) >= 0.7
    ballots = spatial.predict_missing_ballots(spark, sample).toPandas()
    assert (ballots["predicted"] == ballots["position"]).mean() >= 0.93
    controls = (
        forecasts.infer_caucus(spark, sample).toPandas().query("party in ('D', 'R')")
    )
    assert (
        len(controls) >= 30 and (controls["leans"] == controls["party"]).mean() >= 0.9
    )


def assert_output_unchanged(
    spark, job, folders: list[str], columns: list[str], count: int
) -> None:
    before, after = (rows_of(job(spark, folder), *columns) for folder in folders)
    assert len(before) == count > 0
    assert not any(None in row for row in before)
    assert before == after


def test_held_out_results_do_not_leak(spark, odd, odd_rows, tmp_path):
    held_out = [row for row in odd_rows["vote_meta"] if row["vote_number"] % 5 == 0]
    changed = [
        r | {"result": "Failed"} if r in held_out else r for r in odd_rows["vote_meta"]
    ]
    folders = [odd, write_tables(tmp_path, **odd_rows | {"vote_meta": changed})]
    job = forecasts.predict_roll_call_outcome
    assert_output_unchanged(
        spark, job, folders, ["vote_id", "probability"], len(held_out)
    )


def test_held_out_bills_do_not_leak(spark, odd, odd_rows, tmp_path):
    held_out = {
        row["bill_id"] for row in odd_rows["bills"] if row["bill_number"][-1] in "05"
    }
    changed = [row for row in odd_rows["vote_meta"] if row["bill_id"] not in held_out]
    folders = [odd, write_tables(tmp_path, **odd_rows | {"vote_meta": changed})]
    job = forecasts.predict_floor_vote
    assert_output_unchanged(
        spark, job, folders, ["bill_id", "probability"], len(held_out)
    )


def test_imputed_ballots_do_not_depend_on_block_size(spark, sample, empty, monkeypatch):
    columns = "vote_id", "legislator_id", "position", "predicted"
    baseline = rows_of(spatial.predict_missing_ballots(spark, sample), *columns)
    assert sum(row[2] == row[3] for row in baseline) >= 0.93 * len(baseline) > 0
    monkeypatch.setattr(spatial, "_BLOCK_ROLL_CALLS", 2)
    assert rows_of(spatial.predict_missing_ballots(spark, sample), *columns) == baseline
    assert spatial.predict_missing_ballots(spark, empty).isEmpty()


def test_held_out_ballots_do_not_leak(spark, odd, odd_rows, tmp_path):
    numbers = {row["vote_id"]: row["vote_number"] for row in odd_rows["vote_meta"]}

    def is_held_out(ballot: dict) -> bool:
        if ballot["position"] not in ("Yea", "Nay") or ballot["vote_id"] not in numbers:
            return False
        return (
            numbers[ballot["vote_id"]] + ord(ballot["legislator_id"][-1:] or "\0")
        ) % 10 == 0

    changed = [
        r | {"position": "Nay"} if is_held_out(r) else r for r in odd_rows["ballots"]
    ]
    folders = [odd, write_tables(tmp_path, **odd_rows | {"ballots": changed})]
    columns = ["vote_id", "legislator_id", "predicted"]
    count = sum(map(is_held_out, changed))
    assert_output_unchanged(
        spark, spatial.predict_missing_ballots, folders, columns, count
    )


def test_held_out_parties_do_not_leak(spark, odd, odd_rows, tmp_path):
    members = odd_rows["legislators"]
    held_out = [
        row for row in members if row["id"][-1] in "05" or row["party"] not in "DR"
    ]
    changed = [
        row | {"party": "I", "caucus": "?"} if row in held_out else row
        for row in members
    ]
    folders = [odd, write_tables(tmp_path, **odd_rows | {"legislators": changed})]
    job = forecasts.infer_caucus
    assert_output_unchanged(
        spark, job, folders, ["legislator_id", "leans"], len(held_out)
    )


def roll_call(vote_id: str, **overrides) -> dict:
    base = {
        "vote_number": 1,
        "date": datetime(2025, 1, 3),
        "result": "Passed",
        "category": "x",
    }
    return (
        base
        | {"vote_id": vote_id, "chamber": vote_id[0], "source_filename": "x"}
        | overrides
    )


def ballot(vote_id: str, member_id: str, is_yea: bool) -> dict:
    return {
        "vote_id": vote_id,
        "legislator_id": member_id,
        "position": "Yea" if is_yea else "Nay",
    }


def test_trajectories_recover_true_ideal_points_and_detect_drift(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_points = rng.normal(0, [0.35, 0.8], (40, 2)) + np.outer([-1, 1] * 20, [1, 0])
    ids = [f"M{number:02}" for number in range(40)]
    members = [
        {"id": m, "bioguide_id": m, "party": "DR"[n % 2]} for n, m in enumerate(ids)
    ]
    vote_meta, ballots = [], []
    for congress in (99, 100):
        for number in range(300):
            vote_meta.append(roll_call(f"h{number}-{congress}.1"))
            log_odds = rng.normal() + true_points @ rng.normal(0, 2.5, 2)
            is_yea = log_odds > rng.logistic(size=40)
            ballots += [
                ballot(vote_meta[-1]["vote_id"], *pair) for pair in zip(ids, is_yea)
            ]
        true_points[0] = [1.2, 0]
    folder = write_tables(
        tmp_path, legislators=members, vote_meta=vote_meta, ballots=ballots
    )
    fitted = trajectories.ideal_points_over_time(spark, folder).toPandas()
    latest = fitted.query("congress == '100'").set_index("legislator_id").sort_index()
    assert np.corrcoef(latest["dim1"], true_points[:, 0])[0, 1] > 0.95
    assert abs(np.corrcoef(latest["dim2"], true_points[:, 1])[0, 1]) > 0.95
    assert latest["drift"]["M00"] > 3 * latest["drift"].drop("M00").max()
    assert (
        latest["dim1_error"].between(0.01, 0.3).all()
        and (latest["polarisation"] > 2).all()
    )


def test_trajectories_are_finite_for_every_edge_case_member(spark, as_if_large, odd):
    fitted = trajectories.ideal_points_over_time(spark, odd).toPandas()
    assert len(fitted) == sum(votes.shape[1] for _, votes in iter_vote_matrices(odd))
    assert np.isfinite(fitted[["dim1", "dim2", "dim1_error", "dim2_error"]]).all(
        axis=None
    )


def test_unanimous_votes_yield_zero_ideal_points(spark, tmp_path):
    ballots = [ballot("h1-119.1", member_id, True) for member_id in "AB"]
    ballots.append(ballot("s1-119.1", "C", False))
    vote_meta = [roll_call("h1-119.1"), roll_call("s1-119.1", vote_number=5)]
    folder = write_tables(tmp_path, vote_meta=vote_meta, ballots=ballots)
    assert rows_of(spatial.ideal_points(spark, folder), "score") == [(0,)] * 3
    assert (
        rows_of(trajectories.ideal_points_over_time(spark, folder), "dim1")
        == [(0,)] * 3
    )
    outcomes = forecasts.predict_roll_call_outcome(spark, folder)
    assert rows_of(outcomes) == [("s1-119.1", True, 2 / 3)]


def test_constraint_audit_counts_each_violation(spark, tmp_path):
    vote_meta = [
        roll_call("h1"),
        roll_call("h2"),
        roll_call("h2"),
        roll_call("h3", amendment_id="unknown"),
        roll_call("h1", amendment_id="unknown", date=None),
    ]
    audit = audits.constraint_audit(spark, write_tables(tmp_path, vote_meta=vote_meta))
    assert rows_of(audit.where("violations > 0")) == [
        ("vote_meta", "foreign key amendment_id", 2),
        ("vote_meta", "not null", 1),
        ("vote_meta", "unique vote_id", 4),
    ]


def test_chambers_with_opposite_majorities_share_a_scale(spark, tmp_path):
    rng = np.random.default_rng(1)
    members = []
    vote_meta = []
    ballots = []
    for chamber, parties in (("h", "DDDR" * 15), ("s", "DRRR" * 15)):
        ids = [f"{chamber}{number}" for number in range(60)]
        members += [
            {"id": m, "bioguide_id": m, "party": p} for m, p in zip(ids, parties)
        ]
        true_points = rng.normal(0, [0.3, 0.8], (60, 2))
        true_points[:, 0] += [1 if party == "R" else -1 for party in parties]
        for number in range(200):
            vote_meta.append(roll_call(f"{chamber}{number}-99.1"))
            is_yea = rng.normal() + true_points @ rng.normal(0, 2, 2) > rng.logistic(
                size=60
            )
            ballots += [
                ballot(vote_meta[-1]["vote_id"], *pair) for pair in zip(ids, is_yea)
            ]
    folder = write_tables(
        tmp_path, legislators=members, vote_meta=vote_meta, ballots=ballots
    )
    fitted = trajectories.ideal_points_over_time(spark, folder).toPandas()
    means = fitted.pivot_table("dim1", "party", "chamber")
    assert ((means["h"] - means["s"]).abs() < fitted["dim1_error"].median()).all()


def test_unpack_ballots_handles_sparse_member_indices():
    row = [{"word": 100 * word, "yea": 1, "nay": -(2**63)} for word in range(400)]
    members, votes = unpack_ballots(pa.array([row, row[:1]]))
    assert members[:4].tolist() == [0, 63, 6400, 6463]
    assert votes.tolist() == [[1, -1] * 400, [1, -1] + [0] * 798]
