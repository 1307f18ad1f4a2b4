"""crashcast: Spark jobs for dated incident records.

Loads daily JSON feeds of traffic collisions and the people involved into
date-partitioned tables, rolls them up into daily series, fits trend and
seasonality forecasts with prediction intervals for one or many series, and
reports actual against predicted counts.  Every job is a DataFrame plan that
Spark partitions and shuffles; Python runs on executors only for the small
per-series model solve.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
