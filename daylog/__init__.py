"""daylog: Spark jobs that turn free-text Thai/English daily health notes into
per-person daily features, insight digests and baseline wellbeing models.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, windows, joins and aggregations, so the same code runs on a
laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
