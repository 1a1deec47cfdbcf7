"""Operators: lazy functions from store DataFrames to report DataFrames.

Beside the modules lie ``<job>.sql`` files: DuckDB SQL over the raw store tables
(registered as views under their table names) that states, independently of the
Spark code, what the job of that name returns.  Tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name -> reference DuckDB SQL, for every ``.sql`` file beside the operators."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
