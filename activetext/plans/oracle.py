"""Reference SQL for the jobs, for DuckDB over the same tables.

Each ``sql/<name>.sql`` file states in plain SQL what the job of that name
returns, over views named after the tables (``tweets``, ``pool_tweets``,
``tweet_labels``, ``tweet_stream``, ``model_metrics``).  Tests run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("activetext.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
