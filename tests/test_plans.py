"""Physical plans keep the work on the JVM, aggregate by hash and never window over all ticks."""

import re

import pytest

from tickflow.plans import ingest, state, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [state.current_state, state.pair_state_as_of, state.registered_pairs, state.latest_per_pair,
     ingest.ingest_outcome_summary, topics.cast_measures_strict],
)
def test_no_python_and_no_sort_aggregate(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "SortAggregate" not in plan


def test_pair_state_shuffles_once_after_partial_aggregation(spark, tiny_dir):
    plan = _plan(state.current_state(spark, tiny_dir))
    hash_exchanges = re.findall(r"Exchange hashpartitioning", plan)
    assert len(hash_exchanges) == 1
    assert plan.count("HashAggregate") == 2


@pytest.mark.parametrize("job", [state.pair_state_history,
                                 ingest.poll_gaps, state.gauge_samples])
def test_every_window_has_a_partition_key(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows
    assert all(keys.strip() for keys in windows)
