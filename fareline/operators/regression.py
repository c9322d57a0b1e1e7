"""Least-squares slopes with fixed effects, from sufficient statistics aggregated in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_sxx, regr_sxy, regr_syy, when

# Within-stratum variation in x below this threshold is treated as floating-point error.
_VARIANCE_EPSILON = 1e-12


def estimate_fixed_effects_slope(
    df: DataFrame, keys: Sequence[str], strata: Sequence[str], x: str, y: str
) -> DataFrame:
    """Estimate the slope of `y` on `x` for each group, with a fixed effect per stratum.

    Confounders that vary only between strata cannot bias the `estimate`. `std_error` assumes independent
    rows. Both are null where `x` never varies within a stratum. Rows with a null `x` or `y` are ignored.
    """
    sums = (
        df.dropna(subset=[x, y])
        .groupBy(*keys, *strata)
        .agg(
            count("*").alias("n"),
            regr_sxx(y, x).alias("sxx"),
            regr_sxy(y, x).alias("sxy"),
            regr_syy(y, x).alias("syy"),
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("strata"),
            *(F.sum(name).alias(name) for name in ("n", "sxx", "sxy", "syy")),
        )
    )
    return sums.withColumn(
        "sxx", when(col("sxx") > _VARIANCE_EPSILON, col("sxx"))
    ).selectExpr(
        *keys,
        "n AS observations",
        "sxy / sxx AS estimate",
        "sqrt(try_divide(greatest(syy - sxy * sxy / sxx, 0), n - strata - 1) / sxx) AS std_error",
    )
