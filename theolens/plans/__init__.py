"""Runnable jobs.

Every public function here takes ``(spark, base_dir)`` - ``base_dir`` being
the folder that holds the source tables as ``<table>.parquet`` - plus an
optional :class:`~theolens.config.CampaignConfig`, and returns a DataFrame.
"""
