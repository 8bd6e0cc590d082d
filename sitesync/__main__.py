"""Entry point for ``python -m sitesync`` and ``spark-submit``."""

from sitesync.cli import main

if __name__ == "__main__":
    main()
