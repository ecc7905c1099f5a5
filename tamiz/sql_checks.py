"""Reference DuckDB SQL for cross-checking query results on a second engine.

Each statement is stored in the ``sql`` directory next to its query and reads snapshot tables by
name. A ``${name}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

import re
from pathlib import Path


def load_check_statements() -> dict[str, str]:
    """Load all statements, keyed by name, with their subquery placeholders expanded."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}
