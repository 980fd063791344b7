"""Entry point for ``python -m civitally`` and ``spark-submit``."""

from civitally.cli import main

if __name__ == "__main__":
    main()
