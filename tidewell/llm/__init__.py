"""Training-data preparation at corpus scale: archives, text extraction,
quality filtering, deduplication, mixing, tokenisation and sharding.

Every operator is a function from DataFrames to DataFrames. Tables a job
needs more than once are written under the session's shared checkpoint folder
and read back, so a lost executor costs only the tasks it was running.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
