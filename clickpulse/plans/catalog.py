"""Name -> job lookup for the command line and the test suite.

Every public function of a plans module that takes (spark, d) is a job; d is the data folder.
"""

from __future__ import annotations

import inspect
from importlib import resources

from clickpulse.plans import behaviour, incremental, lake, marts, modeling, models, nightly, reports, shop, trips

MODULES = [behaviour, incremental, lake, marts, modeling, models, nightly, reports, shop, trips]


def _jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and [*inspect.signature(fn).parameters][:2] == ["spark", "d"]:
                out[name] = fn
    return out


JOBS = _jobs()


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what a job returns, if there is one."""
    f = resources.files("clickpulse.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None
