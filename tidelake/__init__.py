"""tidelake: Spark-native ingestion of relational source tables into a Parquet lake.

The package reads source tables (over JDBC or from landed snapshots), pseudonymises personal-data
columns, stamps a run date and writes one snapshot per run date.  It also offers the relational
table rules of the sources (keys, defaults, schema conformance, update stamps, auto-increment keys)
and change-data-capture handling as DataFrame operators, batch and streaming.

Sub-packages:

- ``sources``   : where rows come from (JDBC reads, landed snapshot tables).
- ``functions`` : column expressions (masking, run-date stamps, parsing, time bases, key ranges).
- ``operators`` : DataFrame-to-DataFrame operators (constraints, maintenance, changes, profiles).
- ``plans``     : configuration, the lake layout and the ingestion job.
- ``streaming`` : Structured Streaming and micro-batch jobs over change feeds and landing files.
- ``jobs``      : ready-made jobs over a folder of source tables, one function per report.
"""

__version__ = "0.1.0"
