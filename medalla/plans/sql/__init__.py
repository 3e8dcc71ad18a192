"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

Each ``<query>.sql`` file is one SELECT over the raw tables, registered as views under
their table names. Shared steps live in ``_<name>.sql`` files holding one
``name AS (...)`` common table expression; a file lists the ones it needs on a first line
``-- uses: a, b`` and ``reference_sql`` prepends them (dependencies first).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The full SQL text of one query, shared steps included."""
    text = (HERE / f"{name}.sql").read_text()
    order: list[str] = []

    def visit(frag: str) -> None:
        if frag in order:
            return
        for dep in _uses((HERE / f"_{frag}.sql").read_text()):
            visit(dep)
        order.append(frag)

    for u in _uses(text):
        visit(u)
    body = _body(text)
    if not order:
        return body
    ctes = ",\n".join(_body((HERE / f"_{f}.sql").read_text()) for f in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql_texts() -> dict[str, str]:
    """Every query's reference SQL by query name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
