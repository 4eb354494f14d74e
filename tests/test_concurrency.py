"""Test concurrent execution of steps."""

import threading

import pytest

from vitrine.concurrency import side_by_side


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = threading.Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert side_by_side(spark, lambda: count_rows(7), lambda: count_rows(2)) == [7, 2]


def test_exception_propagates_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_steps_inherit_caller_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert side_by_side(spark, lambda: set(sc.getJobTags())) == [{"nightly"}]
    finally:
        sc.removeJobTag("nightly")
