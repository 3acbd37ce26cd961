"""innkeep: Spark jobs for a hotel reception's data.

``innkeep.jobs`` holds one ready-to-run job per report, rule or load (each takes a
SparkSession and the folder of raw tables); the packages underneath hold the
operators they are built from.
"""

__version__ = "0.1.0"
