"""Configuration, lake layout and the ingestion job.

- ``spec``   : sources, tables and PII lists, from YAML or from a configuration table.
- ``lake``   : lake directories and snapshot writes with whole-table or per-date replacement.
- ``ingest`` : the daily ingestion of a configured source, table by table.
"""
