"""The standard normal CDF and its inverse, which Spark SQL does not provide.

Each formula references its argument many times, so the argument is first projected into a column.
Spark then evaluates it only once, and the generated code stays small.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, log, signum, sqrt, when

from loanrisk.functions.numeric import clip, polynomial

# Minimum distance of a probability from 0 and 1, where the inverse CDF is infinite.
PROBABILITY_MARGIN = 1e-10

# erfc(x) * exp(x^2) as a product of rational functions, accurate to double precision for x >= 0.
# Dia (2023), "Approximate incomplete integrals, application to complementary error function".
_ERFC_FACTORS = (
    ((0.56418958354775629,), (1.0, 2.06955023132914151)),
    (
        (1.0, 2.71078540045147805, 5.80755613130301624),
        (1.0, 3.47954057099518960, 12.06166887286239555),
    ),
    (
        (1.0, 3.47469513777439592, 12.07402036406381411),
        (1.0, 3.72068443960225092, 8.44319781003968454),
    ),
    (
        (1.0, 4.00561509202259545, 9.30596659485887898),
        (1.0, 3.90225704029924078, 6.36161630953880464),
    ),
    (
        (1.0, 5.16722705817812584, 9.12661617673673262),
        (1.0, 4.03296893109262491, 5.13578530585681539),
    ),
    (
        (1.0, 5.95908795446633271, 9.19435612886969243),
        (1.0, 4.11240942957450885, 4.48640329523408675),
    ),
)

# (Numerator, denominator) coefficients of the inverse CDF, highest degree first, for the
# central region and for tails down to 1e-11. Wichura (1988), Algorithm AS 241.
_QUANTILE_CENTRE = (
    (2.5090809287301226727e3, 5.2264952788528545610e3),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (3.3871328727963666080e0, 1.0),
)
_QUANTILE_TAIL = (
    (7.7454501427834140764e-4, 1.0507500716444168432e-9),
    (2.2723844989269184583e-2, 5.4759380849953449460e-4),
    (2.4178072517745061177e-1, 1.5198666563616457197e-2),
    (1.2704582524523683826e0, 1.4810397642748007459e-1),
    (3.6478483247632046050e0, 6.8976733498510000455e-1),
    (5.7694972214606914055e0, 1.6763848301838038494e0),
    (4.6303378461565452959e0, 2.0531916266377588219e0),
    (1.4234371107496835773e0, 1.0),
)


def clip_probability(probability: Column) -> Column:
    """Clip a probability to stay at least ``PROBABILITY_MARGIN`` above 0 and below 1."""
    return clip(probability, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)


def with_normal_cdf(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column with the standard normal CDF evaluated at ``value``."""
    scaled_df = df.withColumn(output_col, value / math.sqrt(2))
    abs_x = F.abs(output_col)
    tail_prob = exp(-abs_x * abs_x) / 2
    for numerator, denominator in _ERFC_FACTORS:
        tail_prob = tail_prob * (
            polynomial(numerator, abs_x) / polynomial(denominator, abs_x)
        )
    is_positive = (col(output_col) > 0).cast("double")
    return scaled_df.withColumn(output_col, F.abs(is_positive - tail_prob))


def with_normal_quantile(
    df: DataFrame, output_col: str, probability: Column
) -> DataFrame:
    """Add a column with the standard normal inverse CDF of the clipped ``probability``."""
    p, x = col(output_col), col("_argument")
    centred_p = p - 0.5
    is_central = F.abs(centred_p) <= 0.425
    argument = when(is_central, 0.180625 - centred_p * centred_p).otherwise(
        sqrt(-log(least(p, 1 - p))) - 1.6
    )
    quantile = when(
        is_central, centred_p * _evaluate_rational(_QUANTILE_CENTRE, x)
    ).otherwise(signum(centred_p) * _evaluate_rational(_QUANTILE_TAIL, x))
    return (
        df.withColumn(output_col, clip_probability(probability))
        .withColumn("_argument", argument)
        .withColumn(output_col, quantile)
        .drop("_argument")
    )


def _evaluate_rational(
    coefficients: tuple[tuple[float, float], ...], x: Column
) -> Column:
    numerator, denominator = zip(*coefficients)
    return polynomial(numerator, x) / polynomial(denominator, x)
