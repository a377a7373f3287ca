"""Entry point for ``python -m reqwatch`` and ``spark-submit``."""

from reqwatch.cli import main

if __name__ == "__main__":
    main()
