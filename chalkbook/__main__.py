"""Command-line entry point for ``python -m chalkbook`` and ``spark-submit``."""

from chalkbook.cli import main

if __name__ == "__main__":
    main()
