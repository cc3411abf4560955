"""Video and channel analytics on Spark.

Raw API responses are ingested into keyed ``channels`` and ``videos`` tables, then cleaned into a
single fact table that feeds reports, dashboard panels and BI exports.
"""

__version__ = "0.1.0"
