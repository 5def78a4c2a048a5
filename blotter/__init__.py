"""blotter: Spark jobs for timestamped, categorised incident records.

The package lands raw incident snapshots as clean Parquet, lays them out as
month- or day-partitioned tables clustered by category, publishes counts per
offense type and period, and answers dashboard, data-quality and change-feed
questions on top of them. Every operator is a DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (pandas batch functions, the paged-API
# source) is shipped by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
