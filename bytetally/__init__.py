"""bytetally: metering of mobile data usage on Spark.

Usage events (a user moved N bytes through an antenna with an app) arrive as
JSON messages on a topic. bytetally decodes them, archives them as
hour-partitioned Parquet, joins them to the user dimension and publishes byte
totals per antenna, user and application, both as watermarked 5-minute
windows with Structured Streaming (the speed layer) and as hourly batches that
also report users over their hourly quota (the batch layer).

Everything is a plain ``DataFrame -> DataFrame`` function shared by batch and
streaming, with reading and writing kept at the edges:

- ``bytetally.functions``: column expressions (payload decoding, UTC calendar
  fields and window starts);
- ``bytetally.sources``: message streams, the archive, the user dimension;
- ``bytetally.operators``: decoding, enrichment, windowed totals, quota
  checks, audits and profiles;
- ``bytetally.sinks``: metric tables, replay-safe appends, hour upserts, the
  historical copy and dimension provisioning;
- ``bytetally.streaming``: the streaming archive, streaming metrics and
  idempotent micro-batch sinks;
- ``bytetally.plans``: the runnable jobs (batch layer, speed layer and the
  reports), each taking a Spark session and a folder of tables.

``python -m bytetally`` runs the batch layer, a backfill, the speed layer or
any report from the command line.
"""

__version__ = "0.1.0"
