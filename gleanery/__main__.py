"""Entry point for running a job with ``python -m gleanery`` or ``spark-submit``."""

from gleanery.cli import main

if __name__ == "__main__":
    main()
