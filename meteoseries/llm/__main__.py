import sys

from meteoseries.llm.cli import main

sys.exit(main())
