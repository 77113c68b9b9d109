"""CLI entry point for ``python -m loanrisk`` and ``spark-submit``."""

import sys

from loanrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
