"""Entry point for ``python -m tidehouse`` and for ``spark-submit``."""

from tidehouse.cli import main

if __name__ == "__main__":
    main()
