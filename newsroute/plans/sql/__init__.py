"""DuckDB SQL stating what some jobs return, used by the test suite as an
independent check.  Each file is named after the job it checks and reads
the input tables as views named after them.  Statements on the prediction log
begin with the steps in ``prediction_log.part``, which type and name its rows."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    folder = resources.files(__package__)
    steps = folder.joinpath("prediction_log.part").read_text(encoding="utf-8")
    return folder.joinpath(f"{name}.sql").read_text(encoding="utf-8").replace("{prediction_log}", steps)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
