"""CLI entry point for `python -m chubasco` and `spark-submit`."""

from chubasco.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
