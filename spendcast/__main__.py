"""Entry point for `python -m spendcast` and for spark-submit."""

from spendcast.cli import main

if __name__ == "__main__":
    main()
