"""Every job stated in SQL returns exactly the rows of that SQL.

The SQL runs on DuckDB over the same Parquet files. Jobs and their SQL are
found by name: job ``name`` beside constant ``NAME_SQL`` in the same module.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import canonical, data_dir, duck

MODULES = ["keyed", "bags", "persons", "relations", "sorts", "texts_vectors", "history", "upkeep", "jobs"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"keyflow.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod, attr[:-4].lower(), id=f"{m}.{attr[:-4].lower()}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", list(_pairs()))
def test_matches_its_sql(spark, mod, name, folder):
    root = data_dir(folder)
    got = getattr(mod, name)(spark, root)
    expected = duck(root).execute(getattr(mod, f"{name.upper()}_SQL"))
    expected_cols = [d[0] for d in expected.description]
    assert got.columns == expected_cols
    assert canonical(got.collect()) == canonical(expected.fetchall())
