"""Reference SQL for the studies' queries, one file per query, named for what it computes.

Each file is DuckDB SQL over the input tables registered as views under
their own names.  A first line ``-- uses: a, b`` names other files whose
results it reads; ``load`` returns standalone SQL with those inlined as
common table expressions.  Tests run the Spark job and the SQL on the same
tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_raw(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def load(name: str) -> str:
    """Standalone SQL for ``name`` with every file it uses inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
