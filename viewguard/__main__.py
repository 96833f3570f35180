"""Entry point for ``python -m viewguard`` and ``spark-submit``."""

from viewguard.cli import main

if __name__ == "__main__":
    main()
