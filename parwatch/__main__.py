"""Entry point for ``python -m parwatch`` and ``spark-submit``."""

from parwatch.cli import main

main()
