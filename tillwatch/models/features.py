"""Features binned into integer bands. Band 0 means missing, so nulls and outliers need no special handling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from tillwatch.events import HOME_COUNTRIES
from tillwatch.fraud.rules import build_purchase_history
from tillwatch.functions.shop import home_country

AMOUNT_LIMITS = (0.01, 50, 100, 150, 200, 250, 300, 350, 400, 450, 500.01, 5000)
GAP_LIMITS_SEC = (2, 15, 30, 60, 120, 300, 600, 3600, 86_400)
PURCHASE_FEATURES = (
    "amount_band",
    "gap_band",
    "away_from_home",
    "rare_country",
    "new_country",
    "repeated_amount",
)


def band(value: Column, thresholds: Sequence[float]) -> Column:
    """Bin a value: return 1 plus the number of ascending `thresholds` it meets or exceeds, or 0 for null."""
    return coalesce(
        sum((value >= threshold).cast("int") for threshold in thresholds) + 1, lit(0)
    )


def answer(condition: Column) -> Column:
    """Encode a boolean as a band: 1 for false, 2 for true and 0 for null."""
    return band(condition.cast("int"), [1])


def count_by_band(df: DataFrame, features: Sequence[str]) -> dict[str, dict[int, int]]:
    """Count rows per band of each feature. Only a few dozen counts are collected, regardless of input size."""
    counts = {name: {} for name in features}
    histogram = (
        df.unpivot([], list(features), "feature", "band")
        .groupBy("feature", "band")
        .count()
    )
    for feature, band_index, count in histogram.collect():
        counts[feature][band_index] = count
    return counts


def lookup_band_value(feature: str, values: Mapping[int, float]) -> Column:
    """Look up the value for each row's `feature` band, defaulting to 0."""
    values_by_band = [
        values.get(band_index, 0.0) for band_index in range(max(values, default=0) + 1)
    ]
    return coalesce(get(lit(values_by_band), col(feature)), lit(0.0))


def build_purchase_features(events: DataFrame) -> DataFrame:
    """Add `PURCHASE_FEATURES` to the purchase history, using only the current and previous purchase (no lookahead)."""
    country = col("country")
    features = (
        band(col("amount"), AMOUNT_LIMITS),
        band(col("gap_sec"), GAP_LIMITS_SEC),
        answer(country != home_country()),
        answer(~country.isin(*HOME_COUNTRIES)),
        answer(country != col("previous.country")),
        answer(col("amount") == col("previous.amount")),
    )
    return build_purchase_history(events, "amount").withColumns(
        dict(zip(PURCHASE_FEATURES, features, strict=True))
    )
