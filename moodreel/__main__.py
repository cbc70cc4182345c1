"""Entry point for `python -m moodreel` and for spark-submit."""

from moodreel.cli import main

if __name__ == "__main__":
    main()
