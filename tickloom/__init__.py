"""tickloom: market time-series analytics on Spark.

The package turns raw trade prints and vendor minute bars into price bars,
technical indicators, data-quality profiles, chronological train/test splits,
random-forest close models and the tables behind trend, distribution and
error charts. Every step is a DataFrame transformation that Spark plans and
distributes; only bounded results (a split time, a handful of metrics, a
feature ranking) ever reach the driver.

Layout:

* ``sources``   - table readers, tick normalisation, ZIP archive ingest, CSV I/O
* ``operators`` - bar building, profiling, splitting, histograms
* ``functions`` - indicator expressions and per-ticker recurrence kernels
* ``plans``     - end-to-end jobs with the signature ``(spark, base_dir)``
* ``streaming`` - Structured Streaming jobs over the trade feed
"""

import sys as _sys

__all__ = ["sources", "operators", "functions", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to
    Python workers, so executors need no installed copy of the package."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
