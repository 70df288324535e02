"""Tests that corpus queries return the same rows when tasks are killed at random and retried by Spark."""

from __future__ import annotations

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from stopclock.llm import queries
from tests.comparing import assert_same_rows


@contextmanager
def killing_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Kill about a third of the tasks launched in this context shortly after they start, and yield their IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    rng = random.Random(0)
    stop_event = threading.Event()
    killed_task_ids = []
    get_next_task_id = jvm_context.taskScheduler().nextTaskId

    def kill_random_tasks(end_id: int) -> None:
        while not stop_event.wait(rng.uniform(0.01, 0.1)):
            start_id, end_id = end_id, get_next_task_id()
            sampled_ids = [
                task_id for task_id in range(start_id, end_id) if rng.random() < 1 / 3
            ]
            killed_task_ids.extend(
                task_id
                for task_id in sampled_ids
                if jvm_context.killTaskAttempt(task_id, False, "killed by the test")
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(kill_random_tasks, get_next_task_id())
        try:
            yield killed_task_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.source_mix,
        queries.repeated_window_removal,
        queries.near_duplicate_classes,
        queries.repeated_byte_removal,
        queries.top_collocations,
        queries.source_divergence,
    ],
)
def test_task_retries_do_not_change_results(spark, small_tables, query):
    expected = query(spark, small_tables).collect()
    with killing_tasks(spark) as killed_task_ids:
        result = query(spark, small_tables).collect()
    assert killed_task_ids and expected
    assert_same_rows(result, expected)
