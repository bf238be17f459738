"""SQL statements of what the jobs compute, used to check them on a second engine.

Each file computes one result over the raw tables (registered as views under
their own names). A file may start with ``-- uses: a, b`` to read the results
of other files by name; :func:`load_sql` inlines them as common table
expressions, dependencies first.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def load_sql(name: str) -> str:
    """The complete query for ``name`` with everything it uses inlined."""
    deps = _ordered(name, [])
    body = _body(_text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_text(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
