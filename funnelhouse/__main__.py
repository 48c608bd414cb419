"""Entry point for ``python -m funnelhouse`` and ``spark-submit``."""

from funnelhouse.cli import main

if __name__ == "__main__":
    main()
