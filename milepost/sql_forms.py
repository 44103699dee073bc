"""Reference implementations of the jobs in DuckDB SQL, used to verify results independently.

Each statement is stored in a ``sql`` folder next to its job. The statements favor clarity over
performance and share the view definitions in ``plans/sql/terms``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_TERMS_DIR = _PACKAGE / "plans" / "sql" / "terms"


def names() -> list[str]:
    """Return the names of all reference statements."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load(name: str) -> str:
    """Load a self-contained statement. Running it requires the lake's tables as views."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return prepend_shared_terms(path.read_text(encoding="utf-8"))


def get_omitted_columns(statement: str) -> list[str]:
    """Return the job output columns a statement omits because their values are unspecified."""
    match = re.search(r"(?m)^-- Open columns: (.*)$", statement)
    return match[1].split(", ") if match else []


def prepend_shared_terms(query: str) -> str:
    """Prepend CTEs for the shared views that a query references, directly or transitively."""
    view_definitions = {}
    for path in _TERMS_DIR.glob("*.sql"):
        text = path.read_text(encoding="utf-8")
        view_definitions.update(
            re.findall(r"(?ms)^CREATE VIEW (\w+) AS\n(.*?);$", text)
        )

    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str, current_view: str | None = None) -> None:
        for name in re.findall(r"(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql):
            if name in view_definitions and name not in ctes and name != current_view:
                collect_dependencies(view_definitions[name], name)
                ctes[name] = f"{name} AS (\n{view_definitions[name]}\n)"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query}\n)"
        if ctes
        else query
    )
