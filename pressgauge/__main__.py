"""CLI entry point for ``python -m pressgauge`` and ``spark-submit``."""

from pressgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
