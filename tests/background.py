"""Run the cases of a parametrised test concurrently.

On tiny tables a Spark job's runtime is dominated by single-threaded query planning. Submitting all
cases up front and having each test wait for its own result makes the suite several times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_MAX_WORKERS = 6


@contextmanager
def checked_in_background(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple[Hashable, ...], Future]]:
    """Run ``check`` in a thread pool for each selected test that uses the fixture.

    ``check`` receives the test's parameters. Yields the futures, keyed by those parameters.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [tuple(item.callspec.params.values()) for item in test_items]
    executor = ThreadPoolExecutor(_MAX_WORKERS)
    try:
        yield {case: executor.submit(check, *case) for case in cases}
    finally:
        executor.shutdown(cancel_futures=True)
