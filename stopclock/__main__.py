"""Entry point for ``python -m stopclock`` and ``spark-submit``."""

from stopclock.cli import main

if __name__ == "__main__":
    main()
