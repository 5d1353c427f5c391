"""Entry point for ``python -m grantloom``."""

import sys

from grantloom.cli import main

sys.exit(main())
