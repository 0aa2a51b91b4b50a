"""encore: a Spark-native warehouse for music-streaming events.

Page-view and listen events are decoded from JSON messages, given surrogate
keys and loaded into a star schema of seven dimensions, one bridge and two
facts.  The same DataFrame functions serve batch loads and Structured
Streaming micro-batches.  Session facts are versioned as slowly changing
dimensions of type 2, and a set of profiling queries checks the raw streams.

Sub-packages:

* ``functions``  column expressions: surrogate keys, UTC calendar parts, flags
* ``operators``  reusable DataFrame operators: filters, first-row-per-key,
  skew-safe neighbour windows, SCD2 versioning, distributed ranking
* ``sources``    table, CSV, JDBC and message (Kafka-shaped) readers and writers
* ``plans``      the star-schema builders, profiling checks and dashboards
* ``streaming``  idempotent micro-batch loaders built on the plans
* ``jobs``       one entry point per job, reading a folder of Parquet tables
"""

__version__ = "0.1.0"
