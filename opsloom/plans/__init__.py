"""Ready-to-run queries over a directory of landing tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame and can be run from the
command line. Queries that write tables also take `output`, the warehouse directory, which defaults
to a new directory under `spark.checkpoint.dir`. In each domain, `queries` contains the jobs and
reports, and `steps` exposes intermediate results for tracing a figure back to its source rows.
"""

from datetime import date, datetime

# Default dates are fixed so that query results are reproducible. Scheduled runs pass their own
# dates.
RUN_AT = datetime(2024, 5, 10)
FIRST_DAY = date(2024, 3, 1)
CUT_OFF = datetime(2024, 4, 15)
