"""CLI entry point for `python -m plotveil` and `spark-submit`."""

from plotveil.cli import main

if __name__ == "__main__":
    main()
