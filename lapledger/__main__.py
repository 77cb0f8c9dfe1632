"""Entry point for ``python -m lapledger`` and ``spark-submit``."""

from lapledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
