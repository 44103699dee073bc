"""Run a corpus job with ``python -m milepost.llm JOB CORPUS_DIR``."""

import sys

from milepost.cli import main
from milepost.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
