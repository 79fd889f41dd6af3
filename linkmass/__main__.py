import sys

from linkmass.plans.command_line import main

sys.exit(main())
