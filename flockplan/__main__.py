"""CLI entry point for ``python -m flockplan`` and ``spark-submit``."""

from flockplan.cli import main

if __name__ == "__main__":
    main()
