"""``python -m vitrine``: the job command line (see ``vitrine.jobs.cli``)."""

import sys

from vitrine.jobs.cli import main

sys.exit(main())
