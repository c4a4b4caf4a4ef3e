"""Run a test module's jobs concurrently, since query planning dominates runtime on small data."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def get_selected_params(request: pytest.FixtureRequest, *names: str) -> list[tuple]:
    """Return the values of the named parameters for the module's selected tests."""
    items = (item for item in request.session.items if item.module is request.module)
    parameters = (item.callspec.params for item in items if hasattr(item, "callspec"))
    return [
        tuple(p[name] for name in names) for p in parameters if p.keys() >= set(names)
    ]


def precompute_calls(
    func: Callable, call_args: Iterable[tuple[Hashable, ...]]
) -> Iterator[Callable]:
    """Submit the calls to a thread pool and yield a memoized ``func``, for use in a fixture."""
    executor = ThreadPoolExecutor(max_workers=5)
    futures = {args: executor.submit(func, *args) for args in dict.fromkeys(call_args)}

    def get_result(*args: Hashable):
        if args not in futures:
            futures[args] = executor.submit(func, *args)
        return futures[args].result()

    yield get_result
    executor.shutdown(cancel_futures=True)
