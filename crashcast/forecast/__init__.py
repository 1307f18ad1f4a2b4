"""Trend and seasonality forecasting for one or many daily series.

The model is additive: a continuous piecewise-linear trend with changepoints
placed over the first part of the history, weekly and yearly Fourier
seasonality, Gaussian noise, and priors that shrink the trend change sizes
towards zero (Laplace) and the other coefficients towards zero (normal).
Fitting is maximum a posteriori.

Series features, changepoint positions and all scoring are Spark column
expressions; only the small per-series solve runs in Python, one
``applyInPandas`` group per series.  A daily series holds one row per
observed day, so a group is bounded by the calendar, not by the data volume.
"""
