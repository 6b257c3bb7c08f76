import sys

from comptoir.llm.cli import main

sys.exit(main())
