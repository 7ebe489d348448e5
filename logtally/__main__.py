"""CLI entry point for ``python -m logtally`` and ``spark-submit``."""

from logtally.cli import main

if __name__ == "__main__":
    main()
