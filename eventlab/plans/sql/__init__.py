"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables as
views named after them.  ``{other_name}`` inside a file stands for the text of
another file, so shared steps such as cleaning are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z][a-z0-9_]*)\}")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of ``name`` with every ``{other}`` include expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)
