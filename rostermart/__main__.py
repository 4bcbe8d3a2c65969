"""Entry point for `python -m rostermart` and for spark-submit."""

from rostermart.cli import main

if __name__ == "__main__":
    main()
