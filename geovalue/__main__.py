"""CLI entry point for `python -m geovalue` and spark-submit."""

from geovalue.cli import main

if __name__ == "__main__":
    main()
