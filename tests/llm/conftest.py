"""Pytest setup for running tests on the supplied, edge-case and empty corpus tables."""

from __future__ import annotations

import pytest


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    """Parametrize tests that request `tables` over the supplied, edge-case and empty datasets."""
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("tables", ["supplied", "odd", "empty"])
