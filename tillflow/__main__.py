"""Entry point for ``python -m tillflow`` and ``spark-submit``."""

from tillflow.cli import main

if __name__ == "__main__":
    main()
