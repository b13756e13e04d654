"""CLI entry point for ``python -m offermill`` and ``spark-submit``."""

from offermill.cli import main

main()
