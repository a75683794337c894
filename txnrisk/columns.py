"""Names of the library's input and derived columns."""

from dataclasses import astuple, dataclass

LABEL = "is_fraud"
SCORE = "score"
PREDICTION = "prediction"

TIME_GAP = "time_between_transactions"
TIME_GAP_BY_MERCHANT = "time_between_transactions_by_merchant"
RUNNING_MEAN = "running_mean_amount_by_merchant"
RUNNING_STD = "running_std_amount_by_merchant"
IS_ABNORMAL = "is_anormal_amount"
VISIT_NUMBER = "times_using_same_merchant"
CARD_COUNT = "num_transactions_by_cc"
DISTANCE = "distance_between_transactions"
DISTANCE_BY_MERCHANT = "distance_between_transactions_by_merchant"
MERCHANT_WOE = "transformed_merchant"

PASS_THROUGH_FEATURES = ("amount", "is_online", "signal_a", "signal_b")
HISTORY_FEATURES = (
    TIME_GAP,
    TIME_GAP_BY_MERCHANT,
    RUNNING_MEAN,
    RUNNING_STD,
    IS_ABNORMAL,
    VISIT_NUMBER,
    CARD_COUNT,
    DISTANCE,
    DISTANCE_BY_MERCHANT,
)
DERIVED_FEATURES = (*HISTORY_FEATURES, MERCHANT_WOE)
MODEL_FEATURES = (*PASS_THROUGH_FEATURES, *DERIVED_FEATURES)


@dataclass(frozen=True)
class TransactionColumns:
    """Column names for the required fields of a transaction table.

    ``key`` is a unique, non-null integer that defines arrival order. In ``label``, 1 is
    fraud, 0 is legitimate and any other value is treated as unlabelled.
    """

    key: str = "txn_id"
    card: str = "credit_card_number"
    time: str = "txn_time"
    merchant: str = "merchant"
    amount: str = "amount"
    latitude: str = "latitude"
    longitude: str = "longitude"
    label: str = LABEL

    @property
    def required(self) -> tuple[str, ...]:
        return astuple(self)


DEFAULT_COLUMNS = TransactionColumns()
