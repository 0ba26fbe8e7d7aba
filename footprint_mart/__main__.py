"""Entry point for ``python -m footprint_mart`` and for ``spark-submit``."""

from footprint_mart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
