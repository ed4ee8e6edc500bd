"""votetrail: timing analytics for voting-machine event logs on Apache Spark.

The package turns nested log archives into a validated, partitioned log table,
then measures the time between consecutive votes on each machine: gap
histograms, fast-vote bursts, per-machine pace statistics and audits of the raw
logs.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, windows, aggregations and joins, so the work runs on
the cluster and grows with the data.

Sub-packages:

* ``sources``   -- table readers, archive expansion, writers and sinks.
* ``functions`` -- column expressions (charset decoding, field parsing).
* ``operators`` -- reusable relational operators (gaps, bursts, ingest rules,
                   skew-safe ordered scans, statistics, sketches, models).
* ``plans``     -- end-to-end jobs that read tables and return results.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["constants"]
