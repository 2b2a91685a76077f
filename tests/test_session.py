"""Tests for Spark session configuration and the ordering of concurrent actions."""

from threading import Event

import pytest

from hemicycle.session import DEFAULT_STARTUP_CONF, in_turn


def test_spark_starts_with_static_conf(spark):
    assert {
        name: spark.sparkContext.getConf().get(name) for name in DEFAULT_STARTUP_CONF
    } == DEFAULT_STARTUP_CONF


def test_concurrent_actions_take_effect_in_submission_order(spark):
    child_is_ready, effects = Event(), []

    def run_parent(after) -> None:
        assert child_is_ready.wait(30)
        after()
        effects.append("parent")

    def run_child(name: str, after) -> int:
        child_is_ready.set()
        after()
        effects.append(name)
        return len(effects)

    with in_turn(spark) as submit:
        submit(run_parent)
        get_result = submit(run_child, "child")
    assert (effects, get_result()) == (["parent", "child"], 2)


def test_failure_propagates_past_action_that_does_not_wait(spark):
    effects = []
    with pytest.raises(ZeroDivisionError), in_turn(spark) as submit:
        submit(lambda after: 1 / 0)
        submit(lambda after: None)
        submit(lambda after: effects.append(after()))
    assert effects == []
