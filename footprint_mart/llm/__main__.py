"""Entry point for ``python -m footprint_mart.llm`` and for ``spark-submit``."""

from footprint_mart.llm.cli import main

if __name__ == "__main__":
    main()
