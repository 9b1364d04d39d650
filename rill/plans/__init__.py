"""Ready-made jobs over a data folder, and reference SQL that states some of their results.

``reference_sql(name)`` returns DuckDB SQL over views named like the tables
(``click_log``, ``text_lines``, ``topic_messages``, ``url_store``) that computes what job
``name`` returns; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
