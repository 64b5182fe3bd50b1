"""tidemark: clickstream and event-time analytics on Spark DataFrames.

Batch jobs read a stored click log (or any DataFrame with the same columns) and
compute windowed metrics, rankings, joins, running aggregates, watermark audits,
timers and sink payloads.  Streaming forms of the same jobs live in
``tidemark.streaming``.  Every operator is a function from DataFrame(s) to a
DataFrame; the jobs registered for the stored tables live in ``tidemark.plans``.
"""

__version__ = "0.1.0"
