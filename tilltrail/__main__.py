"""Entry point for ``python -m tilltrail`` and ``spark-submit``."""

from tilltrail.cli import main

if __name__ == "__main__":
    main()
