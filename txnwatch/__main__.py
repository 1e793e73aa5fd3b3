"""Entry point for ``python -m txnwatch`` and for ``spark-submit``."""

from txnwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
