"""Jobs over a folder of tables: each reads what it needs from ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` for the
extracts, change feeds, outbox tables and receiver responses. Jobs that change the
outbox publish the next tables to a versioned store (see ``sources.store``) and return
a report of what they did.
"""

import datetime as dt

# Clock used by acknowledgement jobs when none is given, so reruns give the same tables.
DEFAULT_CLOCK = dt.datetime(2027, 1, 1, 0, 0, 0)
