import sys

from lagoa.cli import main

sys.exit(main())
