import sys

from shelfwise.cli import main

sys.exit(main())
