"""CLI entry point for `python -m cohortscope` and spark-submit."""

from cohortscope.cli import main

if __name__ == "__main__":
    main()
