"""Entry point for ``python -m tunetrail`` and spark-submit."""

from tunetrail.cli import main

if __name__ == "__main__":
    main()
