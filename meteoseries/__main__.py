import sys

from meteoseries.cli import main

sys.exit(main())
