"""CLI entry point for ``python -m tabulab`` and ``spark-submit``."""

from tabulab.cli import main

main()
