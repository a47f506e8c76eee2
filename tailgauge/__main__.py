"""CLI entry point for `python -m tailgauge` and `spark-submit`."""

from tailgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
