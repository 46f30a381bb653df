"""Entry point for ``python -m hearthwalk`` and ``spark-submit``."""

from hearthwalk.cli import main

if __name__ == "__main__":
    main()
