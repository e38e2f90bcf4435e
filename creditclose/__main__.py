import sys

from creditclose.cli import main

sys.exit(main())
