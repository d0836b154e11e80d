"""Entry point for ``python -m tallyrun`` and for spark-submit."""

from tallyrun.cli import main

if __name__ == "__main__":
    main()
