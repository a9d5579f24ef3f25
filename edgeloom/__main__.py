import sys

from edgeloom.cli import main

sys.exit(main())
