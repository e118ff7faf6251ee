"""hourlens: hour-keyed webcam and environmental-observation analytics on Spark.

The library cleans weather-station and tide-gauge exports, turns delivered
camera images into pixel tables, pairs frames with the observations of their
hour and trains MLlib classifiers that predict the weather or the tide level
from a picture.  Every job is a composition of DataFrame operators, so Catalyst
plans it and the work scales with the cluster.

Layout:

* ``sources``   - readers for the raw tables (station lines, gauge rows,
  camera frames, LIBSVM histogram lines) and the file formats the jobs
  exchange (CSV, JSON lines, LIBSVM).
* ``functions`` - ``Column -> Column`` building blocks (CSV field splitting,
  weather and tide labels, time keys, pixel unpacking, sensor arrays).
* ``operators`` - ``DataFrame -> DataFrame`` operators (cleaning, frame
  preparation, joins with size-checked broadcasts, splits, models, metrics,
  approximate statistics, gap analysis).
* ``plans``     - end-to-end jobs ``(spark, tables_dir, ...) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
