"""censoflow: school-census microdata as Spark DataFrame jobs.

Yearly census archives are landed as versioned CSV files, the newest version
of each table is staged as text, the staging tables are projected into a star
schema by a declarative column mapping, and a set of metric views is
published over it.  Every step is a DataFrame operator, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
