"""Run the jobs of a parametrized test concurrently, since on small data each job spends most of its time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[dict[object, Future]]:
    """Submit `run` for each value of `parameter` in the selected tests that use the requesting fixture.

    Yields the futures, keyed by parameter value.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    values = dict.fromkeys(
        item.callspec.params[parameter]
        for item in dependent_tests
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {value: pool.submit(run, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)
