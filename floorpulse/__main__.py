"""Entry point for ``python -m floorpulse`` and ``spark-submit``."""

from floorpulse.cli import main

if __name__ == "__main__":
    main()
