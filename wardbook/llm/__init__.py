"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``runs`` has their (spark, folder) entry
functions.  Nothing else in the library imports this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with the job, so the
# library only has to be installed where the job is submitted.
register_pickle_by_value(sys.modules[__name__])
