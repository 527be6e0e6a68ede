"""Entry point for ``python -m cutline`` and for spark-submit."""

from cutline.cli import main

if __name__ == "__main__":
    main()
