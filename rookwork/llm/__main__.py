"""Command-line interface for the corpus reports: `python -m rookwork.llm --help`."""

from __future__ import annotations

from rookwork import cli
from rookwork.llm import queries


def reports() -> dict[str, cli.Job]:
    """Return all corpus report jobs, keyed by name."""
    return cli.discover_jobs([queries])


if __name__ == "__main__":
    cli.main(offered=reports())
