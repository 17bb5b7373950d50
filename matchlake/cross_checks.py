"""The results of the jobs stated a second time, in DuckDB SQL, to cross-check them.

Each statement is a file in a `sql` folder beside the code that it checks. It reads the bronze
tables and feeds by name, and may use the result of another file by that file's name.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def sql_statements(*more_folders: Path) -> dict[str, str]:
    """A self-contained statement for every SQL file in this package and in `more_folders`."""
    texts = {
        file.stem: file.read_text()
        for folder in (Path(__file__).parent, *more_folders)
        for file in sorted(folder.rglob("*.sql"))
    }

    def needed(name: str) -> list[str]:
        used = [
            table
            for table in _TABLE_REFERENCE_PATTERN.findall(texts[name])
            if table in texts
        ]
        return list(
            dict.fromkeys([*(step for table in used for step in needed(table)), name])
        )

    def statement(name: str) -> str:
        steps = ",\n".join(
            f"{step} AS MATERIALIZED (\n{texts[step]})" for step in needed(name)
        )
        return f"WITH {steps}\nSELECT * FROM {name}"

    return {name: statement(name) for name in texts}
