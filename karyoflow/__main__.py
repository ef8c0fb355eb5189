"""Entry point for ``python -m karyoflow`` and ``spark-submit``."""

from karyoflow.cli import main

if __name__ == "__main__":
    main()
