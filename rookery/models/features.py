"""Pre-game features. Missing values are imputed and outliers are compressed to a reasonable range."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, log1p, tanh, zeroifnull

from rookery.functions.chess import parse_time_control
from rookery.storage.scratch import checkpoint

TYPICAL_RATING = 1600
_RATING_UNIT = 400
_RATING_SATURATION = 1600


def scale_rating_difference(difference: Column) -> Column:
    """Scale a rating difference to 400-point units, saturating so that typos cannot dominate the fit."""
    return tanh(zeroifnull(difference) / _RATING_SATURATION) * (
        _RATING_SATURATION / _RATING_UNIT
    )


def pairing_features() -> list[Column]:
    """Build features for White's rating advantage (signed and absolute), mean rating and computer flags."""
    white_elo = col("white_elo").cast("double")
    black_elo = col("black_elo").cast("double")
    elo_diff = scale_rating_difference(white_elo - black_elo)
    computer_flags = [
        col(name).eqNullSafe(True) for name in ("white_is_comp", "black_is_comp")
    ]
    return [
        elo_diff,
        F.abs(elo_diff),
        scale_rating_difference((white_elo + black_elo) / 2 - TYPICAL_RATING),
        *computer_flags,
    ]


def clock_features() -> list[Column]:
    """Return the log-transformed base time and increment, and a flag for an unparseable time control."""
    base, increment = parse_time_control(col("time_control"))
    return [log1p(base), log1p(increment), base.isNull()]


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the `features` vector column for Spark ML estimators, replacing nulls with 0."""
    numeric_cols = [zeroifnull(feature.cast("double")) for feature in features]
    return array_to_vector(array(*numeric_cols)).alias("features")


def build_training_examples(
    df: DataFrame, label: Column, features: Sequence[Column], prior: Sequence[float]
) -> DataFrame:
    """Build training rows of `label` and `features`, plus a row of zero features for each label in `prior`.

    This is Laplace smoothing: no label has zero probability, and fitting on empty input is well defined.
    """
    observed = df.select(
        label.cast("double").alias("label"), to_feature_vector(features)
    )
    pseudo_observations = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([float(value) for value in prior])),
        to_feature_vector([lit(0)] * len(features)),
    )
    return checkpoint(observed.union(pseudo_observations))
