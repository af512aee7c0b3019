"""Entry point for ``python -m tillhouse`` and for ``spark-submit``."""

from tillhouse.cli.main import main

if __name__ == "__main__":
    main()
