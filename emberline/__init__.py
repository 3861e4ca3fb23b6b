"""emberline: Spark-native analytics for satellite fire detections and site weather.

The library turns landed fire detections, site boxes and daily weather into a
fact table of fire-weather rows, and builds reports, fire episodes, profiles and
occurrence/intensity models on top of it.  Every operator is a lazy
``DataFrame -> DataFrame`` step (or a ``pyspark.ml`` pipeline), so Catalyst
plans the whole job and nothing passes through the Spark driver.

Layout:

* ``sources``   -- declared schemas, table readers, CSV/Parquet sinks, weather payloads
* ``functions`` -- column expressions: parsing, derived features, class bands
* ``operators`` -- validation, spatial tagging, joins, windows, episodes, hulls, statistics
* ``plans``     -- named jobs over a folder of tables: fact table, reports, profiles
* ``ml``        -- splits, scaling, metrics and the occurrence / intensity models
* ``streaming`` -- Structured Streaming loads of detections and weather payloads
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
