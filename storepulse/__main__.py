"""CLI entry point for ``python -m storepulse`` and ``spark-submit storepulse/__main__.py``."""

from storepulse.cli import main

main()
