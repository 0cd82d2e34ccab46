"""loadstar: warehouse loading and KPI reporting as Spark DataFrame jobs.

The package loads staged delimited files into partitioned tables, merges
changes into keyed dimensions with stable surrogate ids, derives feature
tables from declarative column specs, and turns wide KPI scorecards into
period-over-period drill-down reports. Every job is a DataFrame plan that
Catalyst optimises; only headers, scalars and per-bucket counts ever reach
the Spark driver.
"""

__version__ = "0.1.0"
