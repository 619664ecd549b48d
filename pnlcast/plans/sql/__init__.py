"""DuckDB statements that restate what a job returns, used to test the jobs.

Each file is one query over the source tables registered as views under their
own names. ``{other}`` inside a file is replaced by the statement of
``other.sql``, so shared steps are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def load_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: load_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
