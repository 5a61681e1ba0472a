"""Submitting independent Spark jobs together.

A Spark session accepts jobs from several threads at once.  Steps that do
not depend on each other (the three silver ingests, the first three gold
tables, the four serving upserts) are submitted together so their stages
share the cluster instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: list[Callable[[], T]], max_parallel: int = 4) -> list[T]:
    """Run independent tasks on a few threads; results keep the task order.

    The first failure is raised once all tasks have finished, so no task is
    left running behind an error.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
