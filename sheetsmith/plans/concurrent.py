"""Run independent Spark actions (such as writes of different tables) as concurrent jobs.

Spark schedules jobs submitted from several driver threads side by side, so a small table's write does
not wait behind a large one and the cluster's slots stay busy.  Results keep the order of the inputs;
the first failure is raised after all actions have finished.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(actions: Sequence[Callable[[], T]], max_workers: int = 5) -> list[T]:
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
