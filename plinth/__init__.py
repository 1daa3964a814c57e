"""plinth: batch and streaming data jobs written on the PySpark DataFrame, SQL and
Structured Streaming APIs.

Sub-packages:

* ``sources``    -- readers and writers for tables, files (text, CSV, JSON, Parquet, ORC,
                    Avro) and message topics (Kafka, or a Parquet folder standing in for one).
* ``functions``  -- column expressions: strict integer parsing, delay bands, date and epoch
                    handling, sensor message validation, the wrapping cube function.
* ``operators``  -- DataFrame-to-DataFrame building blocks: text lines and tokens,
                    salted joins for skewed keys, bucketed joins, schema conformance, top-k, graph reachability, keyed merges,
                    JSON columns with inferred schemas, spreading single-piece inputs.
* ``plans``      -- the jobs themselves, one function per query, each taking
                    ``(spark, data_dir, **parameters)`` and returning a DataFrame.
* ``streaming``  -- sensor topic stream jobs with checkpointed, idempotent sinks and
                    logs of partial aggregates.
"""

__version__ = "0.1.0"
