"""Shared job helpers for running steps concurrently and logging findings."""

import logging
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 6
_MAX_LOGGED_FINDINGS = 20


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so small jobs don't idle the cluster.

    The first failure cancels the remaining steps, and its exception is re-raised.
    """
    job_tag = uuid.uuid4().hex

    def run_tagged_step(item: Item) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return step(item)

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_tagged_step),
                item,
            )
            for item in items
        ]
        try:
            completed = wait(futures, return_when=FIRST_EXCEPTION).done
        finally:
            _cancel_unfinished(spark, futures, job_tag)
    for future in completed:
        future.result()
    return [future.result() for future in futures]


def _cancel_unfinished(
    spark: SparkSession, futures: Iterable[Future], job_tag: str
) -> None:
    running = [
        future for future in futures if not future.done() and not future.cancel()
    ]
    # Retry, because a step between Spark jobs can only be cancelled once its next job starts.
    while running:
        spark.sparkContext.cancelJobsWithTag(job_tag)
        running = wait(running, timeout=0.2).not_done


def log_findings(
    logger: logging.Logger, label: str, findings: DataFrame, location: str
) -> None:
    """Log the first few findings as warnings, pointing to the stored table if there are more."""
    rows = findings.take(_MAX_LOGGED_FINDINGS + 1)
    for row in rows[:_MAX_LOGGED_FINDINGS]:
        logger.warning("%s: %s", label, row.asDict())
    if len(rows) > _MAX_LOGGED_FINDINGS:
        logger.warning("%s: there are more, see %s", label, location)
