"""Casino CRM segmentation and campaign projection on Spark.

The package turns raw daily play and account-change histories into a
contactable audience, weekly value metrics, k-medians customer segments with
an elbow-chosen number of segments, a cash-bonus offer per segment, and a
projected campaign lift, cost and return.

Layout:

* ``sources``    declared schemas, table readers, CSV and table sinks
* ``functions``  scalar column expressions (week start, house edge, ...)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      runnable jobs: each takes ``(spark, base_dir)`` and returns
                 a DataFrame over the tables stored under ``base_dir``
* ``streaming``  Structured Streaming and incremental variants
"""

from theolens.config import CampaignConfig

__all__ = ["CampaignConfig"]
