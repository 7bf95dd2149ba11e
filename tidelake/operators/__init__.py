"""DataFrame-to-DataFrame operators.

- ``numbering``   : dense 1..n numbering in a stated order without a single-task window.
- ``changes``     : change-data-capture handling: dedup, latest change, merge, time travel,
  version history, lateness, snapshot comparison.
- ``maintenance`` : column defaults, keyed updates with update stamps, upserts, surrogate keys.
- ``constraints`` : schema conformance, primary- and foreign-key checks, value-domain checks.
- ``profiles``    : table statistics, column profiles, top-k, heavy hitters, key quantiles.
"""
