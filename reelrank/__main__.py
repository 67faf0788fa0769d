"""CLI entry point for `python -m reelrank` and `spark-submit`."""

from reelrank.cli import main

if __name__ == "__main__":
    main()
