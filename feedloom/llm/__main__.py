import sys

from feedloom.llm.cli import main

sys.exit(main())
