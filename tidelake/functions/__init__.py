"""Column expressions shared by the operators and jobs.

- ``masking``  : MD5 pseudonymisation of personal-data columns.
- ``stamps``   : run-date stamping and time-basis conversion.
- ``ranges``   : equal-width key ranges and the read-size rule.
- ``parsing``  : strict parsing of untyped text fields.
"""
