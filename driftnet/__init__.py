"""driftnet: event-log and web-crawl analytics written as Spark DataFrame jobs.

Modules:
    sources    table readers with declared schemas and the sinks the jobs write to
    functions  column expressions (time buckets, URL canonical form, IP parsing, text cleaning)
    operators  DataFrame -> DataFrame operators (reports, crawl state, geo, pages, search)
    plans      ready-made jobs that read a folder of tables and return a result DataFrame
    streaming  Structured Streaming ingestion and stream-fed reports
"""

import sys

from pyspark import cloudpickle

from driftnet.session import build_session, work_dir

# Python UDFs of this package travel with the tasks that use them, so Python workers need not
# have the package installed or on their path (e.g. a session started outside the repository).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
