"""Entry point for ``python -m catchment`` and for ``spark-submit``."""

from catchment.cli import main

if __name__ == "__main__":
    main()
