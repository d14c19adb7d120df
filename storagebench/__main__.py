import sys

from storagebench.cli import main

sys.exit(main())
