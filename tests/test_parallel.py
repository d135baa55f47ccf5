from threading import Barrier

import pytest

from farpoint.parallel import run_concurrently
from farpoint.sources.scratch import new_scratch_path, scratch_scope


def test_tasks_run_concurrently_and_inherit_job_description_and_scratch_scope(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def get_thread_context():
        scratch_dir = new_scratch_path(spark, "table").rpartition("/")[0]
        return sc.getLocalProperty("spark.job.description"), scratch_dir

    def task():
        barrier.wait()
        return get_thread_context()

    sc.setJobDescription("nightly")
    try:
        with scratch_scope(spark):
            assert (
                list(run_concurrently(spark, [task, task]))
                == [get_thread_context()] * 2
            )
    finally:
        sc.setJobDescription(None)


def test_tasks_run_lazily_when_parallelism_is_one(spark):
    started = []
    results = run_concurrently(
        spark, [lambda: "first", lambda: started.append(True)], parallelism=1
    )
    assert next(results) == "first" and not started


def test_task_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        list(run_concurrently(spark, [lambda: 1, lambda: 1 / 0]))
