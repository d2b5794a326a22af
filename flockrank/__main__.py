import sys

from flockrank.cli import main

sys.exit(main())
