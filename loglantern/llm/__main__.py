"""Run with `python -m loglantern.llm` or `spark-submit`."""

import sys

from loglantern.llm.command import main

if __name__ == "__main__":
    sys.exit(main())
