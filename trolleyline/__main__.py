"""CLI entry point for `python -m trolleyline` and spark-submit."""

from trolleyline.cli import main

if __name__ == "__main__":
    main()
