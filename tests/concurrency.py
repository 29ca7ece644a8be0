"""A pytest plugin that runs tests marked `concurrent` in a thread pool on the shared Spark session.

Query planning dominates run time on small tables, so this is about three times faster. A concurrent test may use
only its parameters, `tmp_path` and session-scoped fixtures, and must not modify the session configuration.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest


def is_concurrent(item: pytest.Item) -> bool:
    return item.get_closest_marker("concurrent") is not None


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run serial tests first so that they have exclusive use of the session.

    Within each group, tests in subdirectories come first because they can see the most fixtures.
    """
    items.sort(key=lambda item: (is_concurrent(item), -len(item.path.parts)))
    for item in filter(is_concurrent, items):
        item.fixturenames.append("running_tests")


@pytest.fixture(scope="session")
def running_tests(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory, spark
):
    def resolve_arg(item: pytest.Function, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(request.config.getoption("--at-once"))
    yield {
        item: pool.submit(
            item.obj,
            **{
                name: resolve_arg(item, name)
                for name in inspect.signature(item.obj).parameters
            },
        )
        for item in filter(is_concurrent, request.session.items)
    }
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not is_concurrent(pyfuncitem):
        return None
    pyfuncitem.funcargs["running_tests"][pyfuncitem].result()
    return True
