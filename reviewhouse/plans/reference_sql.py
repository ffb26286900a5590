"""Reference SQL of the catalogue queries, for checking them against another engine.

Each ``sql/<query>.sql`` file is the final SELECT of one catalogue query,
written in the DuckDB dialect over the raw tables registered as views under
their own names. ``sql/warehouse_layers.sql`` states the bronze, silver and gold
layers once as common table expressions; :func:`reference_sql` puts the two
together. Queries whose result is an estimate, a model or a stream have no
reference SQL.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "warehouse_layers"


def _read(name: str) -> str:
    return resources.files("reviewhouse.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_names() -> list[str]:
    folder = resources.files("reviewhouse.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _PRELUDE)


def reference_sql(name: str) -> str:
    """Standalone SQL of query ``name``: the layer definitions followed by its SELECT."""
    return _read(_PRELUDE).rstrip() + "\n" + _read(name)


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
