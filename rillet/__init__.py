"""rillet: word counts, message streams and telemetry on Spark.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in operators, so the same code serves batch tables and Structured
Streaming queries:

* ``rillet.functions`` - column expressions (tokenizing, UTF-8 decoding,
  message keys, JSON reading, CSV record parsing).
* ``rillet.operators`` - the transforms (word counts, message decoding,
  windowed counts, telemetry parsing, the CSV gateway, consumer positions).
* ``rillet.sources`` - tables, topics and folders as DataFrames.
* ``rillet.streaming`` - streaming jobs, sinks, checkpoints and delivery.
* ``rillet.plans`` - ready-made jobs that read a folder of tables and return
  a result DataFrame.
"""

__version__ = "0.1.0"
