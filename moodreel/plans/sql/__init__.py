"""Independent DuckDB reference implementations of the named queries, used to verify their results in tests.

Input tables are exposed as views of the same name. A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load `name.sql` and recursively expand its placeholders into subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
