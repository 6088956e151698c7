"""Cleaning, reporting, anomaly detection and segmentation of retail transactions on Apache Spark.

The package is layered, and each layer depends only on those listed above it:

- ``functions``: ``Column -> Column`` expressions.
- ``sources``: readers and writers for CSV, Parquet and stored tables; synthetic data generation.
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``plans`` and ``streaming``: batch, incremental and streaming jobs that write to output directories.
- ``queries``: named queries over a dataset directory, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
