"""namewatch: find threats in DNS names with Spark.

Loads, cleans, encodes and profiles tables of domain names, scores them with a
character-level recurrent classifier (benign, dga, phishing, tunneling, c2),
trains that classifier across executors, and reports accuracy and query-log
activity as DataFrames.  Every operator takes and returns DataFrames; the jobs
in :mod:`namewatch.plans` read a folder of Parquet tables.
"""

CLASS_NAMES = ["benign", "dga", "phishing", "tunneling", "c2"]
"""Class names in class-id order (ids 0-4)."""

N_CLASSES = len(CLASS_NAMES)

__all__ = ["CLASS_NAMES", "N_CLASSES"]
