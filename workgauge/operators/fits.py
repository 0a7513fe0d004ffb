"""Descriptive regressions relating vacancies, unemployment, prices and wages."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    GROWTH_RANGE,
    INFLATION,
    MARKET_ID,
    OPEN_VACANCIES,
    UNEMPLOYED,
    UNEMPLOYMENT_RATE,
    WAGE_GROWTH,
)
from workgauge.errors import NotConverged
from workgauge.functions.exact import exact_sum
from workgauge.functions.periods import MONTH, calendar_year
from workgauge.operators.frames import join_series
from workgauge.operators.series import filter_valid_rates
from workgauge.sources.scratch import materialize_with_metrics

# Two predictors are treated as collinear if 1 - R^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_beveridge_curves(vacancy_facts: DataFrame, min_pairs: int = 8) -> DataFrame:
    """Fit an OLS regression of log vacancies on log unemployed for each market."""
    y, x = F.log(OPEN_VACANCIES), F.log(UNEMPLOYED)
    vacancies_vary = _varies(OPEN_VACANCIES)
    return (
        vacancy_facts.filter((F.col(OPEN_VACANCIES) > 0) & (F.col(UNEMPLOYED) > 0))
        .groupBy(MARKET_ID)
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_intercept(y, x).alias("intercept"),
            F.when(vacancies_vary, F.regr_slope(y, x))
            .otherwise(0.0)
            .alias("elasticity"),
            F.when(
                vacancies_vary,
                F.try_divide(F.pow(F.covar_pop(y, x), 2), F.var_pop(y) * F.var_pop(x)),
            ).alias("r_squared"),
            _varies(UNEMPLOYED).alias("identified"),
        )
        .filter(F.col("identified") & (F.col("pair_count") >= min_pairs))
        .drop("identified")
    )


def wage_growth_regression(
    wages: DataFrame,
    cpi: DataFrame,
    unemployment: DataFrame,
    markets: DataFrame,
    min_observations: int = 30,
    partitions: int | None = None,
) -> DataFrame:
    """Fit an OLS regression of wage growth on unemployment and 12-month lagged inflation for each sector.

    With two predictors the covariances give a closed-form solution, so a single aggregation fits all sectors.
    """
    lagged_cpi = cpi.filter(
        MONTH.on_boundary("period") & GROWTH_RANGE.holds(INFLATION)
    ).select(MARKET_ID, F.add_months("period", 12).alias("period"), INFLATION)
    monthly_rates = join_series(
        wages.filter(GROWTH_RANGE.holds(WAGE_GROWTH)),
        filter_valid_rates(unemployment),
        partitions=partitions,
    )
    observations = join_series(monthly_rates, lagged_cpi, partitions=partitions)
    sectors = markets.filter(F.isnotnull("sector_code")).select(
        MARKET_ID, "sector_code"
    )

    # w is wage growth, p is lagged inflation and u is the unemployment rate.
    w = WAGE_GROWTH
    p = INFLATION
    u = UNEMPLOYMENT_RATE
    var_p = F.var_pop(p)
    var_u = F.var_pop(u)
    cov_pu = F.covar_pop(p, u)
    cov_pw = F.covar_pop(p, w)
    cov_uw = F.covar_pop(u, w)
    determinant = var_p * var_u - cov_pu * cov_pu
    divisor = F.when(
        _varies(p)
        & _varies(u)
        & (determinant > var_p * var_u * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    beta_p = (cov_pw * var_u - cov_uw * cov_pu) / divisor
    beta_u = (cov_uw * var_p - cov_pw * cov_pu) / divisor
    return (
        observations.join(sectors, MARKET_ID)
        .groupBy("sector_code")
        .agg(
            F.count("*").alias("observations"),
            (F.avg(w) - beta_p * F.avg(p) - beta_u * F.avg(u)).alias("intercept"),
            beta_p.alias("inflation_coefficient"),
            beta_u.alias("unemployment_coefficient"),
            F.sqrt(F.abs(F.var_pop(w) - beta_p * cov_pw - beta_u * cov_uw)).alias(
                "rmse"
            ),
        )
        .filter(F.col("observations") >= min_observations)
    )


def fit_wage_effects(
    wages: DataFrame, markets: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return mean wage growth per area, sector and year, with fitted values from a three-way fixed effects model.

    Cell means weighted by their counts give the same fit as the raw observations. L-BFGS iterates over the cells
    and supports any number of effects. At the optimum, the weighted mean residual is zero within every area, sector
    and year. Raises `NotConverged` if its absolute value exceeds `tolerance` for any of them.
    """
    factors = ["area_id", "sector_code", "calendar_year"]
    market_years = (
        wages.filter(GROWTH_RANGE.holds(WAGE_GROWTH))
        .groupBy(MARKET_ID, calendar_year("period"))
        .agg(F.count("*").alias("months"), exact_sum(WAGE_GROWTH).alias("total"))
    )
    cells, metrics = materialize_with_metrics(
        market_years.join(
            markets.select(MARKET_ID, "area_id", "sector_code").dropna(), MARKET_ID
        )
        .groupBy(*factors)
        .agg(
            F.sum("months").alias("observations"),
            (exact_sum("total") / F.sum("months")).alias("mean_growth_pct"),
        ),
        cells=F.count("*"),
    )
    if not metrics["cells"]:
        return cells.withColumn("fitted_growth_pct", F.col("mean_growth_pct"))

    training_df = cells.withColumn(
        "effects", F.array(*[F.concat_ws("=", F.lit(name), name) for name in factors])
    )
    vectorizer = CountVectorizer(
        inputCol="effects", outputCol="features", vocabSize=2**31 - 1
    )
    # Individual effects are not identifiable. A tiny ridge penalty picks one solution without affecting the fit.
    regression = LinearRegression(
        labelCol="mean_growth_pct",
        weightCol="observations",
        predictionCol="fitted_growth_pct",
        regParam=1e-10,
        solver="l-bfgs",
        maxIter=100_000,
        tol=1e-14,
    )
    fitted = (
        Pipeline(stages=[vectorizer, regression])
        .fit(training_df)
        .transform(training_df)
        .drop("features")
    )
    residual_sum = F.sum(
        F.col("observations") * (F.col("fitted_growth_pct") - F.col("mean_growth_pct"))
    )
    by_effect = fitted.withColumn("effect", F.explode("effects")).groupBy("effect")
    (max_residual,) = (
        by_effect.agg(F.abs(residual_sum / F.sum("observations")).alias("gap"))
        .agg(F.max("gap"))
        .first()
    )
    if not max_residual <= tolerance:
        raise NotConverged(
            f"the wage effects are out of balance by {max_residual} points"
        )
    return fitted.drop("effects")


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
