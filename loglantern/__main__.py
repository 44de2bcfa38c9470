"""Entry point for ``python -m loglantern`` and ``spark-submit loglantern/__main__.py``."""

from loglantern.cli import main

main()
