"""Entry point for ``python -m runledger`` and ``spark-submit``."""

from runledger.cli import main

if __name__ == "__main__":
    main()
