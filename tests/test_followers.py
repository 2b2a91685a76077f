"""Tests that database changes propagate to other sessions and incrementally maintained tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hemicycle import filesystem
from hemicycle.jobs.maintenance import reset_tables
from hemicycle.jobs.publish import VIEWS, latest_view
from hemicycle.jobs.sharing import share
from hemicycle.sources.database import Database
from hemicycle.streaming import feeds
from hemicycle.tables import BALLOTS, VOTE_META
from tests import corpus
from tests.support import rows_of


def update_rows(database: Database, table, condition: str, **values) -> None:
    columns = {
        name: F.lit(value).cast(table.types[name]) for name, value in values.items()
    }
    database.upsert(table, database.read(table).filter(condition).withColumns(columns))


def test_shared_views_match_session_views(spark, odd):
    database = Database(spark, odd).branch()
    share(database, "odd_views")
    for name, view in VIEWS.items():
        shared = spark.newSession().table(f"odd_views.{name}")
        assert (shared.dtypes, rows_of(shared)) == (
            view(database).dtypes,
            rows_of(view(database)),
        )


def test_latest_vote_falls_back_to_earlier_roll_call_from_another_congress(
    spark, odd, tmp_path
):
    source = Database(spark, str(tmp_path / "tables"))
    live_dir = str(tmp_path / "live")
    source.replace(VOTE_META, Database(spark, odd).read(VOTE_META))
    updates = [
        ("false", {}),
        ("vote_id LIKE '%-119.%'", {"date": str(datetime(1950, 1, 1))}),
        (
            "vote_id LIKE 'h1%'",
            {"bill_id": None, "nomination_title": "Alexandria Alder"},
        ),
    ]
    for condition, values in updates:
        update_rows(source, VOTE_META, condition, **values)
        latest = feeds.stream_latest_votes(spark, source.location, live_dir)
        assert rows_of(latest) == rows_of(latest_view(source), *latest.columns)


def test_unpublished_changes_from_failed_write_are_published_by_next_write(
    spark, location, tmp_path, monkeypatch
):
    database = Database(spark, location)
    live_dir = str(tmp_path / "live")
    feeds.stream_live_tallies(spark, location, live_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "rename", lambda *_: 1 / 0)
        update_rows(database, BALLOTS, "vote_id LIKE 'h1%'", position="Yea")
    update_rows(database, BALLOTS, "vote_id LIKE 'h2%'", position="Nay")
    tallies = feeds.stream_live_tallies(spark, location, live_dir).filter(
        "vote_id RLIKE '^h[12]'"
    )
    assert rows_of(tallies, "yea", "nay", "other") == [(0, 2, 0), (3, 0, 0)]
