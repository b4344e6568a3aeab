"""Entry point for ``python -m abasto.llm`` and for spark-submit."""

from abasto.llm.cli import main

if __name__ == "__main__":
    main()
