"""Where source rows come from.

- ``jdbc``   : reads and appends over JDBC, with the size-based choice between one connection and
  equal-width key ranges.
- ``landed`` : source tables already landed as Parquet snapshots, one file or folder per table.
Both expose a reader with ``read(source_name, table_name, split_key)`` returning a ``ReadResult``.
"""
