"""kilnworks: sensor ETL and customer credit scoring as Spark jobs.

Layers, from small to large:

* ``kilnworks.functions`` - Column expressions (unit conversion, the anomaly
  rule, strict parsing, the credit-score formula).
* ``kilnworks.operators`` - DataFrame -> DataFrame transformations.
* ``kilnworks.sources`` - reading and writing landing files, staging CSV,
  path-based Parquet tables and JDBC databases.
* ``kilnworks.plans`` - end-to-end batch jobs and reports over a lake folder.
* ``kilnworks.streaming`` - Structured Streaming ingest and scoring.
"""

__version__ = "0.1.0"
