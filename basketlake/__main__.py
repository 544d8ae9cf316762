"""CLI entry point for ``python -m basketlake`` and ``spark-submit``."""

from basketlake.cli import main

if __name__ == "__main__":
    main()
