"""Run a test module's jobs concurrently, since query planning dominates on tiny tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from loadsluice.session import materialize


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> dict[str, Future[DataFrame]]:
    """Materialize `run_job(name)` for the `name` parameter of each selected test in the module.

    Returns the completed futures, keyed by name.
    """
    tests = (t for t in request.session.items if t.module is request.module)
    names = [
        test.callspec.params["name"] for test in tests if hasattr(test, "callspec")
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            n: pool.submit(lambda n=n: materialize(run_job(n)))
            for n in dict.fromkeys(names)
        }
