"""fathom: Spark jobs for a portfolio of analytics tables.

Sub-packages: ``sources`` (reading and writing tables and text files),
``functions`` (column expressions), ``operators`` (DataFrame-to-DataFrame
building blocks), ``plans`` (the jobs, one module per subject) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
