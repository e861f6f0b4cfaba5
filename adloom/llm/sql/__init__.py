"""Simple DuckDB reference queries used to independently validate selected reports."""

from importlib.resources import files


def load_statement(report_name: str) -> str:
    """Load the SQL for the given report. The query expects views named after the input tables."""
    return files(__name__).joinpath(f"{report_name}.sql").read_text(encoding="utf-8")
