"""Entry point for ``python -m filinglake`` and spark-submit."""

from filinglake.cli import main

if __name__ == "__main__":
    main()
