import sys

from backspool.cli import main

sys.exit(main())
