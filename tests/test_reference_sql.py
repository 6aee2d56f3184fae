"""Each model against its reference SQL, run by DuckDB over the same tables.

Rows are compared as multisets, ignoring order; doubles to 9 significant
digits.  The small and the odd tables (NULLs, repeats, repeated keys) are
both used.
"""

from pathlib import Path

import pytest

from tests.oracle import assert_same, duck, reference_sql
from tillbook.plans import jobs

NAMES = sorted(p.stem for p in (Path(__file__).resolve().parent.parent / "tillbook" / "plans").glob("*.sql"))
_CONNECTIONS = {}


def _con(path):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duck(path)
    return _CONNECTIONS[path]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    path = small_dir if which == "small" else odd_dir
    df = getattr(jobs, name)(spark, path)
    assert_same(df, _con(path), reference_sql(name))
