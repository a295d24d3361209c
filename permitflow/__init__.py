"""Construction permit filing analytics on Apache Spark.

`permitflow.jobs` holds one `(spark, folder)` job per query; the building
blocks are in `functions` (column expressions), `sources` (schemas, readers,
CSV ingest and export), `operators` (staging, enrichment, star schema,
reports, metrics, checks, history, estimates), `plans` (full and incremental
builds and the replay of deliveries) and `streaming` (Structured Streaming
over arriving deliveries).
"""
