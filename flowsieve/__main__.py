"""Run a job with ``python -m flowsieve``, or by passing this file to ``spark-submit``."""

from flowsieve.cli import main

if __name__ == "__main__":
    main()
