"""Named jobs over a dataset folder.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` whose
defaults are the standard dashboard selection.  Some jobs have a reference SQL
statement in a ``.sql`` file beside their module, stating the same result for
DuckDB over the same tables; ``reference_sql`` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` (tables are referred to by their names)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
