"""Scoring dates with model rows, as native Spark expressions.

A model row holds ``start``, ``span_days``, ``y_scale``, ``k``, ``m``,
``sigma`` and the arrays ``changepoints`` (positions on the scaled time
axis), ``delta`` (slope changes), ``weekly`` and ``yearly`` (Fourier
coefficients in sin, cos pairs of increasing harmonic).  Dates are joined to
their series' model row; the dot products are array expressions, so no
Python runs while scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.forecast.config import DEFAULT, WEEK_DAYS, YEAR_DAYS, ForecastConfig
from crashcast.functions.dates import request_date

MODEL_COLUMNS = ["start", "span_days", "y_scale", "k", "m", "sigma", "changepoints", "delta", "weekly", "yearly"]


def scaled_time(ds: Column, start: Column, span_days: Column) -> Column:
    """Days since the first history day as a share of the history's span (NULL for a zero span)."""
    return F.try_divide(F.datediff(ds, start).cast("double"), span_days.cast("double"))


def trend(t: Column, k: Column, m: Column, changepoints: Column, delta: Column) -> Column:
    """Continuous piecewise-linear trend ``m + k*t + sum_j delta_j * max(t - s_j, 0)``."""
    hinge = F.aggregate(
        F.zip_with(delta, changepoints, lambda d, s: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return m + k * t + F.coalesce(hinge, F.lit(0.0))


def fourier(day_number: Column, coefficients: Column, period: float) -> Column:
    """``sum_i a_i*sin(2*pi*i*d/P) + b_i*cos(2*pi*i*d/P)`` over the coefficient pairs."""
    d = day_number.cast("double")

    def term(c: Column, idx: Column) -> Column:
        harmonic = F.floor(idx / 2) + 1
        angle = F.lit(2.0 * math.pi) * harmonic * d / F.lit(period)
        return c * F.when(idx % 2 == 0, F.sin(angle)).otherwise(F.cos(angle))

    total = F.aggregate(F.transform(coefficients, term), F.lit(0.0), lambda acc, x: acc + x)
    return F.coalesce(total, F.lit(0.0))


def components(ds: Column, model: dict[str, Column]) -> dict[str, Column]:
    """Trend, weekly and yearly parts of the forecast in the units of ``y``."""
    t = scaled_time(ds, model["start"], model["span_days"])
    d = F.unix_date(ds)
    scale = model["y_scale"]
    return {
        "trend": scale * trend(t, model["k"], model["m"], model["changepoints"], model["delta"]),
        "weekly": scale * fourier(d, model["weekly"], WEEK_DAYS),
        "yearly": scale * fourier(d, model["yearly"], YEAR_DAYS),
    }


def interval_half_width(ds: Column, model: dict[str, Column], cfg: ForecastConfig = DEFAULT) -> Column:
    """Half width of the prediction interval.

    Beyond the history, future trend changes are assumed to arrive at the
    historical rate with Laplace sizes of scale ``mean(|delta|)``; the variance
    of that process over ``h`` units past the end is ``(2/3)*S*lam^2*h^3``,
    added to the noise variance ``sigma^2``.
    """
    t = scaled_time(ds, model["start"], model["span_days"])
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    n_cp = F.size(model["delta"]).cast("double")
    lam = F.coalesce(
        F.try_divide(F.aggregate(model["delta"], F.lit(0.0), lambda acc, x: acc + F.abs(x)), n_cp),
        F.lit(0.0),
    )
    var = model["sigma"] * model["sigma"] + F.lit(2.0 / 3.0) * n_cp * lam * lam * h * h * h
    return F.lit(cfg.z) * model["y_scale"] * F.sqrt(var)


def _model_cols(prefix: str = "") -> dict[str, Column]:
    return {c: F.col(f"{prefix}{c}") for c in MODEL_COLUMNS}


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which NULL key values match each other (a NULL group is a series too)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a keyed join needs at least one key")
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def last_day() -> Column:
    """The last day that a model row was fitted on."""
    return F.date_add("start", F.col("span_days"))


def next_days(models: DataFrame, periods: int = 1) -> DataFrame:
    """Each model row with ``ds``, once for each of the ``periods`` days after its last one.

    Model rows know their days, so the history is not read again.  A series
    without any day keeps one row with a NULL ``ds``.
    """
    if periods < 1:
        raise ValueError("periods must be >= 1")
    days = F.sequence(F.date_add(last_day(), 1), F.date_add(last_day(), periods))
    return models.select("*", F.explode_outer(days).alias("ds"))


def _scored(dates: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    usable = models.where(F.col("status") == "ok") if "status" in models.columns else models
    return join_on_keys(dates, usable.select(*keys, *MODEL_COLUMNS), keys, "inner")


def predict(models: DataFrame, dates: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """``yhat`` for each (series, ds) whose series has a usable model row."""
    keys = list(keys)
    joined = _scored(dates, models, keys)
    parts = components(F.col("ds"), _model_cols())
    return joined.select(*keys, "ds", (parts["trend"] + parts["weekly"] + parts["yearly"]).alias("yhat"))


def forecast_components(models: DataFrame, dates: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Trend, weekly and yearly parts and their sum for each scored date."""
    keys = list(keys)
    joined = _scored(dates, models, keys)
    parts = components(F.col("ds"), _model_cols())
    return joined.select(
        *keys,
        "ds",
        parts["trend"].alias("trend"),
        parts["weekly"].alias("weekly"),
        parts["yearly"].alias("yearly"),
        (parts["trend"] + parts["weekly"] + parts["yearly"]).alias("yhat"),
    )


def forecast(
    models: DataFrame,
    dates: DataFrame,
    keys: Sequence[str] = ("series",),
    cfg: ForecastConfig = DEFAULT,
    with_components: bool = False,
) -> DataFrame:
    """Estimate and interval bounds (and optionally components) for each scored date."""
    keys = list(keys)
    extra = [c for c in dates.columns if c not in keys and c != "ds"]
    return score_joined(_scored(dates, models, keys), keys, extra, cfg, with_components)


def score_joined(
    joined: DataFrame,
    keys: Sequence[str],
    extra: Sequence[str | Column] = (),
    cfg: ForecastConfig = DEFAULT,
    with_components: bool = False,
) -> DataFrame:
    """Scores rows that already carry ``ds`` and their model's columns; NULL models give NULL scores."""
    keys, extra = list(keys), [F.col(c) if isinstance(c, str) else c for c in extra]
    model = _model_cols()
    parts = components(F.col("ds"), model)
    yhat = parts["trend"] + parts["weekly"] + parts["yearly"]
    half = interval_half_width(F.col("ds"), model, cfg)
    out = joined.select(
        *keys,
        "ds",
        *extra,
        parts["trend"].alias("trend"),
        parts["weekly"].alias("weekly"),
        parts["yearly"].alias("yearly"),
        yhat.alias("yhat"),
        half.alias("_half"),
    )
    names = out.columns[len(keys) + 1 : -5]
    cols = [*keys, "ds", *names, "yhat", (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
            (F.col("yhat") + F.col("_half")).alias("yhat_upper")]
    if with_components:
        cols += ["trend", "weekly", "yearly"]
    return out.select(*cols)


FORECAST_COLUMNS = ["ds", "yhat", "yhat_lower", "yhat_upper"]


def forecast_columns(scored: DataFrame) -> DataFrame:
    """Narrows a forecast to the published columns ``ds, yhat, yhat_lower, yhat_upper``."""
    return scored.select(*FORECAST_COLUMNS)


def prediction_interval(
    scored: DataFrame, models: DataFrame, keys: Sequence[str] = ("series",), cfg: ForecastConfig = DEFAULT
) -> DataFrame:
    """Adds ``yhat_lower`` and ``yhat_upper`` to rows already carrying ``yhat``."""
    keys = list(keys)
    joined = _scored(scored, models, keys)
    half = interval_half_width(F.col("ds"), _model_cols(), cfg)
    rest = [c for c in scored.columns if c not in keys and c not in ("ds", "yhat")]
    return joined.select(
        *keys,
        "ds",
        "yhat",
        (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"),
        *rest,
    )


def model_literals(model_row) -> dict[str, Column]:
    """A single model row as literal columns, for scoring against one fixed model."""
    def arr(values):
        values = list(values or [])
        return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")

    return {
        "start": F.lit(model_row["start"]),
        "span_days": F.lit(int(model_row["span_days"])),
        "y_scale": F.lit(float(model_row["y_scale"])),
        "k": F.lit(float(model_row["k"])),
        "m": F.lit(float(model_row["m"])),
        "sigma": F.lit(float(model_row["sigma"])),
        "changepoints": arr(model_row["changepoints"]),
        "delta": arr(model_row["delta"]),
        "weekly": arr(model_row["weekly"]),
        "yearly": arr(model_row["yearly"]),
    }


def single_model(models: DataFrame):
    """The one usable model row of a one-model table (at most two rows are read)."""
    rows = models.where(F.col("status") == "ok").limit(2).collect() if "status" in models.columns else models.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one usable model row, found {len(rows)}")
    return rows[0]


def score_requests(requests: DataFrame, model_row, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Scores the date text of each request against one fixed model.

    Unreadable text gives a NULL date and NULL scores; every request row is kept.
    The model's coefficients are inlined as literals, so scoring is a narrow
    projection with no join.
    """
    model = model_literals(model_row)
    ds = request_date("feature_1")
    parsed = requests.select("request_id", "received_at", ds.alias("ds"))
    parts = components(F.col("ds"), model)
    yhat = parts["trend"] + parts["weekly"] + parts["yearly"]
    half = interval_half_width(F.col("ds"), model, cfg)
    return parsed.select(
        "request_id",
        "received_at",
        "ds",
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
    )
