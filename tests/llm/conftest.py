import sys
from pathlib import Path

TESTS = Path(__file__).resolve().parents[1]
if str(TESTS) not in sys.path:
    sys.path.insert(0, str(TESTS))

import support

spark = support.spark
small_dir = support.small_dir
odd_dir = support.odd_dir
