"""Reference DuckDB SQL that the corpus reports are tested against. Not designed to scale."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def statement(report: str) -> str:
    """Load a report's reference SQL, which expects the datasets to be registered as views."""
    return (_SQL_DIR / f"{report}.sql").read_text(encoding="utf-8").strip()
