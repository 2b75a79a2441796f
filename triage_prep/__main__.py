"""Entry point for ``python -m triage_prep`` and for ``spark-submit``."""

import sys

from triage_prep.cli import main

if __name__ == "__main__":
    sys.exit(main())
