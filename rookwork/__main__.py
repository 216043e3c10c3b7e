"""Entry point for `python -m rookwork` and spark-submit."""

from rookwork.cli import main

if __name__ == "__main__":
    main()
