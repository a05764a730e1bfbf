"""geolake: geospatial, cohort, grid and catalog data jobs on PySpark DataFrames.

Sub-packages:

* ``functions`` - column expressions (geometry maths, projections, parsing helpers).
* ``sources``   - readers and writers (tables, WKB/WKT/GeoJSON/GML/KML texts, GeoParquet, deliveries).
* ``operators`` - reusable DataFrame operators (spatial joins, latest versions, profiling, catalog, grids).
* ``plans``     - named end-to-end jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Serialize this package's functions by value, so Python tasks on executors that do not have
    the package installed can still run its Arrow functions and data sources."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    try:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ValueError, AttributeError):
        pass


_ship_with_tasks()
