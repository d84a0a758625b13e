"""Entry point for `python -m staymart` and `spark-submit`."""

import sys

from staymart.cli import main

sys.exit(main())
