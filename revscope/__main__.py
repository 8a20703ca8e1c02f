"""CLI entry point for ``python -m revscope`` and ``spark-submit revscope/__main__.py``."""

from revscope.cli import main

if __name__ == "__main__":
    main()
