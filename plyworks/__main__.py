"""Entry point for ``python -m plyworks`` and ``spark-submit``."""

from plyworks.cli import main

main()
