"""Run a job with ``python -m milepost``, or by passing this file to ``spark-submit``."""

import sys

from milepost.cli import main

sys.exit(main())
