"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from hemicycle.cli import discover_commands
from tests.support import physical_plan

JOBS = discover_commands()
VIEWS = ["latest_vote_ids", "enriched_vote_meta"]
REPORTS = [
    name
    for name, job in JOBS.items()
    if ".reports." in job.__module__ and not job.__module__.endswith("previews")
]


@pytest.mark.parametrize("name", VIEWS + REPORTS)
def test_plan_has_no_python_udf_cross_join_or_unconditional_broadcast(
    spark, as_if_large, odd, name
):
    plan = physical_plan(JOBS[name](spark, odd))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|Broadcast", plan)


@pytest.mark.parametrize(
    "name", ["scan_votes", "unknown_voters", "duplicate_documents"]
)
def test_json_body_is_parsed_once(spark, odd, name):
    plan = physical_plan(JOBS[name](spark, odd))
    assert 1 <= plan.count("parseJson") <= plan.count("body:string")


def test_enriched_view_shuffles_only_to_sort(spark, sample):
    plan = physical_plan(JOBS["enriched_vote_meta"](spark, sample))
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<bill_id:string,sponsor_id:string>" in plan


def test_tallies_prune_ballot_columns_and_push_down_position_filter(spark, sample):
    plan = physical_plan(JOBS["result_tally_audit"](spark, sample))
    assert "ReadSchema: struct<vote_id:string,position:string>" in plan
    assert "In(position, [Nay,Yea])" in plan
