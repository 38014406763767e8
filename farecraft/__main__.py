"""The entry point for ``python -m farecraft`` and for ``spark-submit``."""

from farecraft.cli import main

if __name__ == "__main__":
    main()
