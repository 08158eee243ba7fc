"""Run ``python -m trilex``; see :mod:`trilex.cli`."""

import sys

from trilex.cli import main

sys.exit(main())
