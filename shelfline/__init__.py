"""Supply-chain inventory loading and analytics on Spark.

Sub-packages:

- ``functions``: column expressions for cell text (missing tokens, number parsing).
- ``sources``: table readers, CSV folders, delivered-feed conforming, Parquet and JDBC sinks.
- ``operators``: DataFrame-to-DataFrame steps: cleaning, marts, quality, checkpoints, run metrics.
- ``plans``: load jobs with side effects: snapshot, incremental, views, run log.
- ``streaming``: the same loads and reports over deliveries read as a stream.
- ``tasks``: named entry points that take a session and a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel to the executors by value, which then need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
