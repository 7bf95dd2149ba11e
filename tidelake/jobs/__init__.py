"""Ready-made jobs over a landing folder of the marketplace's source tables.

Every job takes ``(spark, folder)``: the folder holds the landed source tables of the two
operational databases (``pg_*`` for PostgreSQL, ``my_*`` for MySQL), the PostgreSQL bookings change
feed, the partner booking feed and the ingestion configuration.  Jobs that write a lake do so in a
fresh folder under the cluster's shared ``spark.checkpoint.dir`` and return what they read back.

- ``ingestion`` : daily snapshot ingestion, lake writes and their replacement rules.
- ``changes``   : change-feed handling for ``production.bookings``.
- ``feed``      : validation, defaults, append, upsert and keys for partner feed files.
- ``quality``   : profiles, key and value checks, cross-source views.
- ``reads``     : source reads: full, filtered, range-partitioned, adaptive, incremental.
- ``streams``   : Structured Streaming and micro-batch versions of the change and feed jobs.
"""
