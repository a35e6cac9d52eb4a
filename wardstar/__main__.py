import sys

from wardstar.cli import main

sys.exit(main())
