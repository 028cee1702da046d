"""Run a job with ``python -m gamegraph <job>``, or pass this file to ``spark-submit``."""

from gamegraph.cli import main

if __name__ == "__main__":
    main()
