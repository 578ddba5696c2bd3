"""farelens: ride-booking warehouse jobs and BI analytics as Spark DataFrame operators.

Packages: ``sources`` (reads, loads, exports), ``functions`` (column functions),
``operators`` (DataFrame -> DataFrame operators), ``plans`` (queries and jobs over the
extracts) and ``streaming`` (Structured Streaming jobs and alert rules).
"""

__version__ = "0.1.0"
