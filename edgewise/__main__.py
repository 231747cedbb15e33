"""CLI entry point for ``python -m edgewise`` and ``spark-submit``."""

from edgewise.cli import main

if __name__ == "__main__":
    main()
