"""roadlens: road-traffic sensor analytics on Spark.

The library turns raw traffic sensor feeds into signal-timing inputs:

* intersection camera counts become time-of-day (TOD) signal plans with per-plan
  volumes and turning rates (``roadlens.plans.intersection``);
* direction counts of intersection groups become shared group plans, chosen by
  PCA plus an automatic K-means / Ward sweep (``roadlens.plans.group``);
* roadside reader detections become travel-time reports between readers
  (``roadlens.plans.travel``).

Every operator is a DataFrame-in, DataFrame-out function, so one Spark job covers
every intersection, group and date of a network.
"""

__version__ = "0.1.0"
