"""keyloom: relational test-data generation, profiling and loading on Spark.

Every generated cell is a pure function of (seed, table, column, row id), so a
table is a ``spark.range`` followed by one ``select`` of column expressions and
the same seed yields the same rows on any cluster size.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (per-schema graph
# walks) travel with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "plans", "operators", "streaming"]
