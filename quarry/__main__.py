"""``python -m quarry``: list or run jobs."""

import sys

from quarry.cli import main

sys.exit(main())
