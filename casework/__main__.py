"""Entry point for ``python -m casework`` and for spark-submit."""

from casework.cli import main

main()
