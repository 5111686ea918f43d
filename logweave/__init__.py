"""logweave: application-log analytics on Apache Spark.

Raw pipe-delimited log lines become a typed, date-partitioned log store, in
batch or with Structured Streaming; the raw text is archived; and operational
questions over any recent range are answered as DataFrames: volume by level,
service and time, latency statistics and distribution, the most frequent
errors, and latency and error-rate anomalies.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark column expressions, so batch jobs, streaming jobs and user code share
them.  Input/output stays in :mod:`logweave.sources` (including the
``growing_text`` stream source for live files); time is always an argument
(``as_of``), never read from the clock inside an operator.  Runnable jobs
live in :mod:`logweave.plans`, streaming jobs in :mod:`logweave.streaming`,
and ``python -m logweave`` runs the common ones from the command line.
"""

__version__ = "0.1.0"
