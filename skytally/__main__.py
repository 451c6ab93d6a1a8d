"""CLI entry point for `python -m skytally` and `spark-submit`."""

from skytally.cli import main

if __name__ == "__main__":
    main()
