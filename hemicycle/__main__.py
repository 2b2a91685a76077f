"""Entry point for ``python -m hemicycle``; can also be passed to ``spark-submit``."""

from hemicycle.cli import main

main()
