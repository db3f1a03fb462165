"""``python -m kilnworks``: see :mod:`kilnworks.cli`."""

import sys

from kilnworks.cli import main

sys.exit(main())
