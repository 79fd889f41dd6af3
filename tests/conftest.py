import sys
from pathlib import Path

HERE = Path(__file__).resolve().parent
for path in (HERE.parent, HERE):
    if str(path) not in sys.path:
        sys.path.insert(0, str(path))

import support

spark = support.spark
small_dir = support.small_dir
odd_dir = support.odd_dir
