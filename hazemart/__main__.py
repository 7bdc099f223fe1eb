"""Entry point for ``python -m hazemart`` and ``spark-submit``."""

from hazemart.cli import main

main()
