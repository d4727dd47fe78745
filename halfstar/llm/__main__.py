"""Command-line interface for the corpus reports: ``python -m halfstar.llm JOB DATA_DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from halfstar import cli
from halfstar.llm import queries
from halfstar.llm.frames import TEXT_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report, and show or write it."""
    cli.main(
        argv, {name: getattr(queries, name) for name in queries.__all__}, TEXT_SETTINGS
    )


if __name__ == "__main__":
    main()
