"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the job modules runs over views named after the input tables
(``shipment_log``, ``shipment_messages``, ``shipment_records``,
``stage_catalog``) and returns the job's rows. The tests compare every job with
its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in ``shipflow.plans``."""
    out = {}
    for entry in resources.files("shipflow.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
