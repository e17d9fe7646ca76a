"""Reference SQL that states what a query returns, used to test the Spark jobs.

Each ``<name>.sql`` file beside a job's code is plain SQL (DuckDB dialect) over the registry
tables registered under their own names. A file may start with ``-- uses: a, b`` to build on
other reference queries; they are inlined as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def _uses(sql: str) -> list[str]:
    for line in sql.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def load(name: str) -> str:
    """The self-contained SQL of ``name`` with its dependencies inlined as CTEs."""
    files = _files()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(files[n].read_text()):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    body = _strip_comments(files[name].read_text())
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(files[d].read_text())}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(sql: str) -> str:
    lines = [line for line in sql.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
