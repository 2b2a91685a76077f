"""Tests for the command-line interface."""

import pytest

from hemicycle.cli import build_parser, main


def test_help_lists_jobs():
    assert "full_refresh" in build_parser().format_help()


def test_options_match_job_parameters():
    options = build_parser().parse_args(
        ["full_refresh", "--data-dir", "in", "--strict"]
    )
    assert (options.data_dir, options.location, options.strict) == ("in", None, True)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["full_refresh"])


def test_result_is_printed_or_saved(spark, sample, tmp_path, capsys):
    args = ["closest_votes", "--location", sample, "--top", "1"]
    main(args)
    assert "absences_decisive" in capsys.readouterr().out
    main([*args, "--save", str(tmp_path / "out")])
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {1}
