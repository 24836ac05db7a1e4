"""CLI entry point for ``python -m weightbook`` and ``spark-submit``."""

from weightbook.cli import main

if __name__ == "__main__":
    main()
