"""Reference implementations of the reports in plain SQL, not designed to scale.

Each file in ``sql/`` is a DuckDB query over views of the datasets that defines the expected output
of the report with the same name. The tests compare the two. Shared SQL fragments are in
``sql/parts/`` and are included through ``$name`` placeholders.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).with_name("sql")
_SQL_PARTS_DIR = _SQL_DIR / "parts"


def names() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return a report's reference query with all shared fragments expanded."""
    return _render_sql_template(_SQL_DIR / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8").strip())
    fragments = {
        name: _render_sql_template(_SQL_PARTS_DIR / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
