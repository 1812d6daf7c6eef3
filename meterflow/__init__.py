"""meterflow: fleet-wide flow-meter telemetry analytics on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function that works on all
meters at once.  Batch jobs and Structured Streaming queries share them.

Sub-packages:

* ``functions``  column expressions (finiteness, clamping, time parsing)
* ``sources``    table, CSV and stream readers; idempotent table writers
* ``operators``  the analytics: ingest, pivot, rolling-median cleaning,
                 statistics, histograms, duration curves, chart series
* ``plans``      ready-made jobs that read a folder of tables and run a chain
* ``streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
