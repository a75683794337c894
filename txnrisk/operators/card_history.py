"""Card history preceding each transaction, both overall and at the same merchant.

The state that features need for a sequence of consecutive payments fits in one *summary* row: the
payment count, the last payment, and the count, mean and sum of squared deviations of the amounts.
A single transaction is also a summary, so the same window can process both, and history from
outside a partition is included by prepending its summary. This supports skew handling, where a
card too large for one task is split into slices, and incremental processing, where a new batch
resumes from the stored summaries of earlier batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from txnrisk.columns import DEFAULT_COLUMNS, TransactionColumns
from txnrisk.functions.numbers import exact_mean, exact_variance, finite
from txnrisk.functions.times import as_number
from txnrisk.operators.skew import SLICE, Slices, plan_slices
from txnrisk.sources.workspace import materialize

CARD_KEYS = ["_card"]
CARD_MERCHANT_KEYS = ["_card", "_merchant"]
LAST_PAYMENT_COLUMNS = ["_key", "_time", "_latitude", "_longitude"]
AMOUNT_MOMENT_COLUMNS = ["_amounts", "_mean", "_squares"]
# The mean of a single transaction is its amount.
CURRENT_AMOUNT_COLUMN = "_mean"

# Within a slice, rows sort by their role first, so the card's summary directly precedes the
# slice's first transaction.
MERCHANT_SUMMARY, CARD_SUMMARY, TRANSACTION = range(3)


@dataclass(frozen=True)
class CardHistory:
    """Per-card history for a DataFrame of transactions. Create instances with ``of``."""

    columns: TransactionColumns
    input_columns: list[str]
    _rows: DataFrame
    _order: list[str]
    _slices: Slices
    _summaries: tuple[DataFrame, DataFrame] | None = None
    _leading: DataFrame | None = None

    @classmethod
    def of(
        cls,
        transactions_df: DataFrame,
        columns: TransactionColumns = DEFAULT_COLUMNS,
        by_time: bool = False,
        row_count: int | None = None,
    ) -> "CardHistory":
        """Build card histories ordered by the key column.

        With ``by_time``, order by payment time and break ties by key; every row must have a time.
        """
        order_cols = ["_time", "_key"] if by_time else ["_key"]
        df = as_summaries(transactions_df, columns)
        slices = plan_slices(df, CARD_KEYS, order_cols, row_count)
        sliced_df = df.withColumn(SLICE, slices.number)
        return cls(columns, transactions_df.columns, sliced_df, order_cols, slices)

    def summaries(self) -> DataFrame:
        """Aggregate transactions by card, merchant and slice, as state for later batches."""
        return self._summarise(self._rows.filter("_card IS NOT NULL"))

    def continuing(
        self,
        batch_summaries_df: DataFrame,
        at_merchants: DataFrame,
        anywhere: DataFrame,
    ) -> "CardHistory":
        """Return a history that resumes from earlier batches, given this batch's summaries.

        ``at_merchants`` summarises prior payments per card and merchant, and ``anywhere`` per card,
        in one or more rows. Both only need to cover the keys present in this batch.
        """
        prior_dfs = [df.drop(SLICE) for df in (at_merchants, anywhere)]
        combined_dfs = tuple(
            batch_summaries_df.unionByName(df, allowMissingColumns=True)
            for df in prior_dfs
        )
        return replace(self, _summaries=combined_dfs)

    def following(self, prior_df: DataFrame) -> "CardHistory":
        """Return a history that resumes from the pre-aggregated summaries in ``prior_df``.

        Expects at most one summary per card and merchant, plus one card-level summary with a null
        ``_merchant``. These are prepended directly to each card's rows, so only cards that are
        split into slices need summaries of the current batch.
        """
        is_sliced = self._slices.is_cut
        is_card_summary = col("_merchant").isNull()
        role = when(is_card_summary, CARD_SUMMARY).otherwise(MERCHANT_SUMMARY)
        window_cols = {SLICE: lit(0), "_role": role, "_later_payments": lit(0)}
        history = replace(
            self, _leading=prior_df.filter(~is_sliced).withColumns(window_cols)
        )
        if not self._slices.cuts:
            return history
        return history.continuing(
            materialize(self._summarise(self._rows.filter(is_sliced))),
            at_merchants=prior_df.filter(is_sliced & ~is_card_summary),
            anywhere=prior_df.filter(is_sliced & is_card_summary),
        )

    def context(self, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return one row per transaction with the columns below, shuffling the transactions once.

        * ``_row``: ``passthrough_cols`` as a struct, which sorts and windows copy as one value.
        * ``_card``, ``_merchant``, ``_mean``: the card, merchant and amount.
        * ``_key``, ``_time``, ``_latitude``, ``_longitude``: the current row's values. The suffix
          ``_before`` refers to the card's previous row, and ``_before_here`` to its previous row
          at this merchant.
        * ``_card_number``, ``_card_total``, ``_visit_number``: the row number within the card, the
          card's total row count, and the row number within the card and merchant.
        * ``_amounts``, ``_mean``, ``_squares`` with the suffix ``_before_here`` or ``_so_far``: the
          card's amount statistics at this merchant, excluding or including the current row.

        Null cards and merchants are grouped like any other key; the features ignore those groups.
        """
        df = self._rows.withColumns(
            {
                "_row": struct(*passthrough_cols),
                "_role": lit(TRANSACTION),
                "_later_payments": lit(0),
            }
        ).drop(*self.input_columns)
        summaries = self._summaries
        if summaries is None and self._slices.cuts:
            summaries = [
                materialize(self._summarise(self._rows.filter(self._slices.is_cut)))
            ] * 2
        if summaries is not None:
            df = df.unionByName(self._carried_in(*summaries), allowMissingColumns=True)
        if self._leading is not None:
            df = df.unionByName(self._leading, allowMissingColumns=True)

        order_by = f"ORDER BY _role, {', '.join(self._order)}"
        card_window = f"PARTITION BY _card, {SLICE} {order_by}"
        payment_count = f"if(_role = {MERCHANT_SUMMARY}, 0, _payments)"
        df = df.selectExpr(
            "*",
            *[
                f"lag({name}) OVER ({card_window}) AS {name}_before"
                for name in LAST_PAYMENT_COLUMNS
            ],
            f"sum({payment_count}) OVER ({card_window} ROWS UNBOUNDED PRECEDING) AS _card_number",
            f"""sum({payment_count} + _later_payments)
                OVER ({card_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
                AS _card_total""",
        ).filter(f"_role != {CARD_SUMMARY}")
        merchant_history_df = _accumulate(
            df, f"PARTITION BY _card, {SLICE}, _merchant {order_by}"
        )
        return merchant_history_df.filter(f"_role = {TRANSACTION}")

    def _summarise(self, transactions_df: DataFrame) -> DataFrame:
        return transactions_df.groupBy(*CARD_MERCHANT_KEYS, SLICE).agg(
            *self._payment_totals(),
            F.count("_mean").alias("_amounts"),
            exact_mean("_mean").alias("_mean"),
            (F.count("_mean") * exact_variance("_mean")).alias("_squares"),
        )

    def _payment_totals(self) -> list[Column]:
        sort_key = f"({', '.join(self._order)})"
        return [
            expr("sum(_payments) AS _payments"),
            *[
                expr(f"max_by({name}, {sort_key}) AS {name}")
                for name in LAST_PAYMENT_COLUMNS
            ],
        ]

    def _carried_in(
        self, merchant_summaries_df: DataFrame, card_summaries_df: DataFrame
    ) -> DataFrame:
        """Return the cumulative summaries of all history preceding each summarised slice.

        These windows process one row per slice, regardless of how many payments a card has.
        Summaries from earlier batches have a null slice number.
        """
        order_by = f"ORDER BY {', '.join(self._order)}"
        merchant_prior_df = _accumulate(
            merchant_summaries_df, f"PARTITION BY _card, _merchant {order_by}"
        ).selectExpr(
            *CARD_MERCHANT_KEYS,
            SLICE,
            f"{MERCHANT_SUMMARY} AS _role",
            "_visit_number - _payments AS _payments",
            *[
                f"{name}_before_here AS {name}"
                for name in LAST_PAYMENT_COLUMNS + AMOUNT_MOMENT_COLUMNS
            ],
        )
        card_window = f"PARTITION BY _card {order_by}"
        running_count = f"sum(_payments) OVER ({card_window})"
        card_prior_df = (
            card_summaries_df.groupBy(*CARD_KEYS, SLICE)
            .agg(*self._payment_totals())
            .selectExpr(
                *CARD_KEYS,
                SLICE,
                f"{CARD_SUMMARY} AS _role",
                f"{running_count} - _payments AS _payments",
                f"sum(_payments) OVER (PARTITION BY _card) - {running_count} AS _later_payments",
                *[
                    f"lag({name}) OVER ({card_window}) AS {name}"
                    for name in LAST_PAYMENT_COLUMNS
                ],
            )
        )
        prior_df = merchant_prior_df.unionByName(
            card_prior_df, allowMissingColumns=True
        )
        return prior_df.filter(
            f"{SLICE} IS NOT NULL AND (_payments > 0 OR _later_payments > 0)"
        )


def card_totals(summaries_df: DataFrame, card_col: str, total_col: str) -> DataFrame:
    """Return the payment count per card, using the given output column names."""
    return summaries_df.groupBy(col("_card").alias(card_col)).agg(
        F.sum("_payments").alias(total_col)
    )


def as_summaries(transactions_df: DataFrame, columns: TransactionColumns) -> DataFrame:
    """Add the columns that represent each transaction as a single-payment summary."""
    amount = finite(columns.amount)
    return transactions_df.withColumns(
        {
            "_card": col(columns.card),
            "_merchant": col(columns.merchant),
            "_payments": lit(1).cast("long"),
            "_key": col(columns.key),
            "_time": as_number(
                col(columns.time), transactions_df.schema[columns.time].dataType
            ),
            "_latitude": finite(columns.latitude),
            "_longitude": finite(columns.longitude),
            "_amounts": amount.isNotNull().cast("long"),
            "_mean": amount,
            "_squares": lit(0.0),
        }
    )


def _accumulate(summaries_df: DataFrame, window: str) -> DataFrame:
    """Compute running aggregates over a merchant window, excluding and including the current row.

    Amounts are summed as offsets from the first amount. This keeps the deviation numerically
    stable for large amounts, and exactly 0 while all amounts are equal.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_running = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    row_sum = "_amounts * (_mean - _first)"
    row_square_sum = "_squares + _amounts * pow(_mean - _first, 2)"

    def build_moment_exprs(
        suffix: str, count: str, total: str, square_sum: str
    ) -> list[str]:
        return [
            f"{count} AS _amounts{suffix}",
            f"_first + try_divide({total}, {count}) AS _mean{suffix}",
            f"greatest({square_sum} - try_divide(pow({total}, 2), {count}), 0) AS _squares{suffix}",
        ]

    return summaries_df.selectExpr(
        "*", f"first(_mean, true) {over_running} AS _first"
    ).selectExpr(
        "*",
        *[
            f"lag({name}) OVER ({window}) AS {name}_before_here"
            for name in LAST_PAYMENT_COLUMNS
        ],
        f"sum(_payments) {over_running} AS _visit_number",
        f"coalesce(sum(_amounts) {over_preceding}, 0) AS _count",
        f"coalesce(sum({row_sum}) {over_preceding}, 0) AS _sum",
        f"coalesce(sum({row_square_sum}) {over_preceding}, 0) AS _square_sum",
        *build_moment_exprs("_before_here", "_count", "_sum", "_square_sum"),
        *build_moment_exprs(
            "_so_far",
            "_count + _amounts",
            f"_sum + coalesce({row_sum}, 0)",
            f"_square_sum + coalesce({row_square_sum}, 0)",
        ),
    )
