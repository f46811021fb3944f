"""trafficlens: page-view analytics for hourly wiki traffic logs on Apache Spark.

The library turns raw hourly snapshot lines (``projectcode pagename pageviews
bytes``) into cleaned, rolled-up and ranked tables: hourly, daily, monthly and
yearly leaderboards, text features of page titles, chart series, page-table
matching, request-log counts and streaming maintenance of the hourly tables.

Every public function is a DataFrame transformation or a job that composes
them; Spark plans and runs all the work.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (the stemmer, the snapshot writer)
# are shipped with the job by value, so executors need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
