"""Runs independent Spark jobs of one plan at the same time.

Spark schedules jobs submitted from several driver threads side by side, so writes that
do not depend on each other (the three level-1 tables of the model build, say) share the
executors instead of queueing. Each call blocks until all jobs are done and re-raises the
first failure.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*jobs: Callable[[], object]) -> list[object]:
    """Runs the callables in parallel threads and returns their results in order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(j) for j in jobs]
        return [f.result() for f in futures]
