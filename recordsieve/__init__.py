"""recordsieve: rule-driven validation, reconciliation, quarantine and
reporting over related operational tables, as PySpark jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (scans and
sinks), ``operators`` (rules, routing, reports, profiles, analytics),
``plans`` (jobs and the query catalog), ``streaming`` (landing and
incremental validation), ``presets`` (the biochar tables and thresholds).
"""

__version__ = "0.1.0"
