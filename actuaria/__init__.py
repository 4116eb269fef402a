"""actuaria: Spark jobs for health-insurance premium-sufficiency studies.

The library classifies billed services through a versioned procedure-code
crosswalk, selects the study cohort, draws repeatable exact-size samples of
people per year, summarises cost and frequency for samples and whole
populations, and audits the tables for repeated people, unclassified
activities and other data problems.  Every function takes and returns Spark
DataFrames, so the work runs distributed on the cluster.
"""

from actuaria.study import Study

__all__ = ["Study"]
