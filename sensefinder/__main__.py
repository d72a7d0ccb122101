"""CLI entry point for ``python -m sensefinder`` and ``spark-submit``."""

from sensefinder.cli import main

if __name__ == "__main__":
    main()
