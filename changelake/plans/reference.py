"""Plain-SQL statements of what some reports return, for checking the Spark plans.

Each ``<name>.sql`` file beside the plans states one report over the stored tables
(registered as views under their table names) in portable SQL that DuckDB runs.
Shared building blocks are spliced in as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Building blocks a statement may refer to by name, and the blocks they need first.
BLOCKS = {"landing_lines": (), "transaction_changes": (),
          "user_level_changes": ("landing_lines",), "topic_envelopes": ()}


def _text(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The statement for report ``name`` with the building blocks it uses inlined."""
    body = _text(name)
    used: list[str] = []

    def need(block: str) -> None:
        for dep in BLOCKS[block]:
            need(dep)
        if block not in used:
            used.append(block)

    for block in BLOCKS:
        if block in body:
            need(block)
    if not used:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_text(b)}\n)" for b in used)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in BLOCKS)
