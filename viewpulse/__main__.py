import sys

from viewpulse.plans.cli import main

sys.exit(main())
