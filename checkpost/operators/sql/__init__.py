"""DuckDB SQL that states what each report returns, used to test the Spark jobs.

Each file is named for the result it computes and reads the tables as
views named after them (raw_stops, police_logs, stop_requests,
request_outcomes).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {
        p.name[:-4]: p.read_text()
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    }
