"""Every job that ships a ``<NAME>_SQL`` statement must return the same rows as DuckDB running it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import loomframe.plans
from tests.oracle import assert_same_rows


def _cases():
    for info in pkgutil.iter_modules(loomframe.plans.__path__):
        module = importlib.import_module(f"loomframe.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, attr), id=f"{info.name}.{fn.__name__}")


@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)
