"""fluxcast: solar X-ray flux preparation, forecasting and scoring on Spark.

The package turns raw instrument readings (a rolling real-time feed and a
decoded archive) into clean minute series, builds windowed training sets,
scores linear and tree models recursively across many streams at once, and
rolls results up into hourly flare classes and accuracy reports.

Layout:

- ``functions``: column expressions (flare class, log flux, time parsing).
- ``sources``: readers and writers for feed snapshots, archive files,
  uploaded CSV files, forecasts and model bundles.
- ``operators``: DataFrame-to-DataFrame building blocks (pairing, minute
  means, regular grids, gap filling, windows, scalers, forecasting).
- ``plans``: end-to-end jobs of ``(spark, data_dir)`` built from operators.
- ``streaming``: incremental versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
