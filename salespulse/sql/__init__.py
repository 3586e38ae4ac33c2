"""DuckDB statements of what the reports return, written independently of the Spark plans.

Each `<report>.sql` file states one report over the input tables registered
as views under their own names. Placeholders in braces take the run
parameters: {month} (reporting month), {as_of}, {first}, {last},
{watermark} and {top_k}. Any other name in braces stands for that report's
statement, or for the part `parts/<name>.sql`, as a subquery.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from salespulse.functions.periods import reporting_month_of


# Reports that return exactly the rows of another report's statement.
ALIASES = {
    "tvf_agent_month_activity": "agent_month_activity",
    "tvf_deal_details": "deal_details_pattern",
    "tvf_tenure_pivot": "tenure_pivot_all",
    "city_report_csv": "city_deals_pivot",
    "streaming_deal_counts": "monthly_deal_counts",
    "streaming_agent_activity": "agent_activity_history",
}


def names() -> list[str]:
    """Reports that have a DuckDB statement, their own or shared."""
    own = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(ALIASES))


class _Values(dict):
    """Run parameters by name; other names give the statement of that name, in parentheses."""

    def __missing__(self, name: str) -> str:
        folder = resources.files(__name__)
        own = folder.joinpath(f"{name}.sql")
        text = (own if own.is_file() else folder.joinpath("parts", f"{name}.sql")).read_text(encoding="utf-8")
        return f"(\n{text.format_map(self)})"


def statement(name: str, as_of: dt.date, first: dt.date, last: dt.date, watermark: dt.datetime, top_k: int = 10) -> str:
    """The DuckDB statement of one report with its parameters filled in."""
    text = resources.files(__name__).joinpath(f"{ALIASES.get(name, name)}.sql").read_text(encoding="utf-8")
    return text.format_map(_Values(
        month=reporting_month_of(as_of).isoformat(),
        as_of=as_of.isoformat(),
        first=first.isoformat(),
        last=last.isoformat(),
        watermark=watermark.isoformat(sep=" "),
        top_k=top_k,
    ))


def statements(as_of: dt.date = dt.date(2025, 11, 15), first: dt.date = dt.date(2024, 1, 1),
               last: dt.date = dt.date(2025, 12, 1), watermark: dt.datetime = dt.datetime(2025, 6, 1)) -> dict[str, str]:
    """Every statement with the given parameters (by default those of the packaged jobs)."""
    return {name: statement(name, as_of, first, last, watermark) for name in names()}
