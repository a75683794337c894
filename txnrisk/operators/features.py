"""Features that compare a transaction with its card's history.

A row with a null card has no history, and a row with a null merchant has no per-merchant history.
The affected features are null, except for the abnormal flag and the distances, which are 0.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from txnrisk import columns as names
from txnrisk.functions.geodesic import LatLon, with_distance_km
from txnrisk.functions.labels import count_frauds, is_labelled
from txnrisk.functions.numbers import ratio_or_zero, sum_where
from txnrisk.functions.times import elapsed
from txnrisk.operators.card_history import CURRENT_AMOUNT_COLUMN, CardHistory

AMOUNT_LIMIT = "amount_limit"
RUNNING_COUNT = "transactions_so_far"

DEFAULT_CONFIDENCE = 2
# An amount must exceed its limit by more than this, so rounding errors cannot trigger the flag.
AMOUNT_TOLERANCE = 1e-6

SECONDS_PER_HOUR = 3600
MAX_TRAVEL_KMH = 900
MIN_SUSPECT_KM = 100


def history_features(
    history: CardHistory,
    features: Sequence[str] = names.HISTORY_FEATURES,
    keep: Sequence[str] | None = None,
    confidence: float = DEFAULT_CONFIDENCE,
    look_ahead: bool = True,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) followed by the requested ``features``.

    Supports the nine history features plus ``amount_limit`` and ``transactions_so_far``. An amount
    is abnormal if it is more than ``confidence`` standard deviations above the prior mean. The
    card's transaction count includes future rows, which are unavailable at serving time; set
    ``look_ahead=False`` to count only up to and including the current row.
    """
    has_card = _has_card()
    has_merchant = _has_card_and_merchant()
    time = col("_time")
    feature_exprs = {
        names.TIME_GAP: when(has_card, elapsed(col("_time_before"), time)),
        names.TIME_GAP_BY_MERCHANT: when(
            has_merchant, elapsed(col("_time_before_here"), time)
        ),
        names.RUNNING_MEAN: when(has_merchant, col("_mean_so_far")),
        names.RUNNING_STD: when(has_merchant, _sample_stddev("_so_far")),
        AMOUNT_LIMIT: _amount_limit(confidence),
        names.IS_ABNORMAL: _is_abnormal(confidence).cast("int"),
        names.VISIT_NUMBER: when(has_merchant, col("_visit_number")),
        names.CARD_COUNT: when(
            has_card, col("_card_total" if look_ahead else "_card_number")
        ),
        RUNNING_COUNT: when(has_card, col("_card_number")),
    }
    distance_specs = {
        names.DISTANCE: (has_card, _place("_before")),
        names.DISTANCE_BY_MERCHANT: (has_merchant, _place("_before_here")),
    }
    keep = keep or [name for name in history.input_columns if name not in features]
    # Pack the other features into one struct to carry them through the many distance projections.
    packed = struct(
        *[
            feature_exprs[name].alias(name)
            for name in features
            if name not in distance_specs
        ]
    )
    df = history.context(keep).select(
        "_row",
        packed.alias("_features"),
        *_place(),
        *_place("_before"),
        *_place("_before_here"),
        *[
            (has_keys & latitude.isNotNull() & longitude.isNotNull()).alias(
                f"_has_{name}"
            )
            for name, (has_keys, (latitude, longitude)) in distance_specs.items()
        ],
    )
    select_exprs = []
    for name in features:
        if name in distance_specs:
            df = with_distance_km(df, name, distance_specs[name][1], _place())
            select_exprs.append(f"if(_has_{name}, {name}, 0) AS {name}")
        else:
            select_exprs.append(f"_features.{name}")
    return df.selectExpr("_row.*", *select_exprs)


def running_statistics(
    transactions: DataFrame,
    column: str,
    columns: names.TransactionColumns = names.DEFAULT_COLUMNS,
) -> DataFrame:
    """Add a numeric column's running mean and sample standard deviation per card and merchant."""
    history = CardHistory.of(transactions, replace(columns, amount=column))
    has_keys = _has_card_and_merchant()
    return history.context(transactions.columns).select(
        "_row.*",
        when(has_keys, col("_mean_so_far")).alias(f"running_mean_{column}_by_merchant"),
        when(has_keys, _sample_stddev("_so_far")).alias(
            f"running_std_{column}_by_merchant"
        ),
    )


def find_impossible_travel(
    history: CardHistory,
    max_kmh: float = MAX_TRAVEL_KMH,
    min_km: float = MIN_SUSPECT_KM,
) -> DataFrame:
    """Find transactions over ``min_km`` from the card's previous one at a speed above ``max_kmh``.

    Times must be in seconds. Late-arriving rows have a negative time gap, so the speed is computed
    from its absolute value.
    """
    key = history.columns.key
    card = history.columns.card
    label = history.columns.label
    gap = elapsed(col("_time_before"), col("_time")).alias("gap_seconds")
    previous, current = _place("_before"), _place()
    pairs = (
        history.context([key, card, label])
        .filter(_has_card() & gap.isNotNull())
        .select(
            "_row.*",
            col("_key_before").alias(f"previous_{key}"),
            gap,
            *previous,
            *current,
        )
    )
    distance = col("distance_km")
    speed = try_divide(distance * SECONDS_PER_HOUR, F.abs("gap_seconds"))
    return (
        with_distance_km(pairs, "distance_km", previous, current)
        .filter((distance > min_km) & (speed.isNull() | (speed > max_kmh)))
        .withColumn("speed_kmh", speed)
        .select(
            key,
            f"previous_{key}",
            card,
            "gap_seconds",
            "distance_km",
            "speed_kmh",
            label,
        )
    )


def evaluate_abnormal_rule(
    history: CardHistory, confidences: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Compute flagged counts, amounts, precision and recall on labelled payments per confidence."""
    label = f"_row.{history.columns.label}"
    is_fraud = col(label) == 1

    def build_metrics(confidence: float) -> Column:
        is_flagged = _is_abnormal(confidence)
        true_positives = count_if(is_flagged & is_fraud)
        return struct(
            lit(confidence).alias("confidence"),
            count_if(is_flagged).alias("flagged_count"),
            true_positives.alias("flagged_frauds"),
            ratio_or_zero(true_positives, count_if(is_flagged)).alias(
                "fraud_precision"
            ),
            ratio_or_zero(true_positives, count_frauds(label)).alias("fraud_recall"),
            sum_where(is_flagged & is_fraud, CURRENT_AMOUNT_COLUMN).alias(
                "fraud_amount"
            ),
            sum_where(is_flagged & ~is_fraud, CURRENT_AMOUNT_COLUMN).alias(
                "legit_amount"
            ),
        )

    metrics = array(*[build_metrics(confidence) for confidence in confidences]).alias(
        "outcomes"
    )
    labelled = history.context([history.columns.label]).filter(is_labelled(label))
    return labelled.agg(metrics).select(inline("outcomes"))


def _has_card() -> Column:
    return expr("_card IS NOT NULL")


def _has_card_and_merchant() -> Column:
    return expr("_card IS NOT NULL AND _merchant IS NOT NULL")


def _place(suffix: str = "") -> LatLon:
    return col(f"_latitude{suffix}"), col(f"_longitude{suffix}")


def _sample_stddev(suffix: str) -> Column:
    count = col(f"_amounts{suffix}")
    sum_squared_deviations = col(f"_squares{suffix}")
    return when(count > 1, sqrt(try_divide(sum_squared_deviations, count - 1)))


def _amount_limit(confidence: float) -> Column:
    limit = col("_mean_before_here") + _sample_stddev("_before_here") * confidence
    return when(_has_card_and_merchant(), limit)


def _is_abnormal(confidence: float) -> Column:
    return (
        col(CURRENT_AMOUNT_COLUMN) - _amount_limit(confidence) > AMOUNT_TOLERANCE
    ).eqNullSafe(True)
