"""CLI entry point for `python -m bidsift` and `spark-submit`."""

from bidsift.cli import main

if __name__ == "__main__":
    main()
