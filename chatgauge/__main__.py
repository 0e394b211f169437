"""CLI entry point for ``python -m chatgauge`` and ``spark-submit``."""

from chatgauge.cli import main

if __name__ == "__main__":
    main()
