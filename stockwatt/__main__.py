"""Entry point for ``python -m stockwatt`` and ``spark-submit``."""

from stockwatt.cli import main

if __name__ == "__main__":
    main()
