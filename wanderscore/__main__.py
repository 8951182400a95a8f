"""Entry point for ``python -m wanderscore`` and ``spark-submit``."""

from wanderscore.cli import main

if __name__ == "__main__":
    main()
