"""Run independent tests concurrently.

A test on small tables uses about one core, mostly for query planning. Tests that request only
shared, read-only fixtures and a temporary directory are therefore submitted to a thread pool
up front, and pytest's call phase just waits for each result. Tests with other fixtures may change
configuration or patch modules, so they run sequentially afterwards.
"""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

SHARED_FIXTURES = {
    "spark",
    "large",
    "engines",
    "small_folder",
    "medium_folder",
    "odd_folder",
    "folders",
}
MAX_WORKERS = 6

_OUTCOME_KEY = pytest.StashKey[Future]()


def _get_parameters(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return (
        inspect.signature(test.function).parameters.keys()
        - _get_parameters(test).keys()
    )


def _is_independent(test: pytest.Function) -> bool:
    in_this_suite = "start_independent_tests" in test.fixturenames
    return in_this_suite and _get_fixture_names(test) <= SHARED_FIXTURES | {"tmp_path"}


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=lambda test: not _is_independent(test))


@pytest.fixture(scope="session", autouse=True)
def start_independent_tests(request, tmp_path_factory) -> Iterator[None]:
    def resolve_fixture(name: str) -> object:
        return (
            request.getfixturevalue(name)
            if name in SHARED_FIXTURES
            else tmp_path_factory.mktemp("test")
        )

    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        for test in filter(_is_independent, request.session.items):
            try:
                kwargs = _get_parameters(test) | {
                    name: resolve_fixture(name) for name in _get_fixture_names(test)
                }
            except LookupError:
                # Defer to pytest so missing sample data is reported only for tests that need it.
                continue
            test.stash[_OUTCOME_KEY] = pool.submit(test.function, **kwargs)
        yield
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
