"""Entry point for ``python -m feedbrief`` and ``spark-submit``."""

from feedbrief.cli import main

if __name__ == "__main__":
    main()
