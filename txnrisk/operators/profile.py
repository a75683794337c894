"""Exploratory column profiling. NaN and infinite values are treated as missing."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    sqrt,
    stack,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructType

from txnrisk.columns import LABEL
from txnrisk.functions.numbers import (
    exact_mean,
    finite,
    is_constant,
    nullify_non_finite,
)
from txnrisk.functions.stacking import stack_columns, stack_numbers
from txnrisk.operators.quantiles import column_percentiles
from txnrisk.operators.sketches import sketch_quantiles
from txnrisk.sources.formats import create_small_table

COLUMN = "column_name"
VALUE_COLUMNS = ("whole", "number", "text")

PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}
HISTOGRAM_BINS = 10
TOP_VALUES = 10

# A column is categorical if its cardinality is within these limits. So is any text column whose
# values occur at least MIN_TEXT_REPEATS times on average.
MAX_NUMBER_CATEGORIES = 10
MAX_TEXT_CATEGORIES = 100
MIN_TEXT_REPEATS = 3

# Distinct-count sketches use 2**14 registers, for a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
SKETCHES_PER_MERGE = 1_000


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles that determine how each column is profiled.

    ``numeric`` columns are measures, ``categories`` are categorical columns such as a merchant or
    a flag, and ``identifiers`` are categorical columns whose cardinality is too high to average a
    measure by.
    """

    numeric: tuple[str, ...]
    categories: tuple[str, ...]
    identifiers: tuple[str, ...] = ()

    @classmethod
    def infer(cls, df: DataFrame, identifiers: Sequence[str] = ()) -> "ColumnRoles":
        """Infer roles, treating text and low-cardinality numeric columns as categorical."""
        non_id_df = df.drop(*identifiers)
        text_cols = text_columns(df.schema)
        numeric = tuple(
            name
            for name, _, cardinality in approximate_distinct_counts(non_id_df).collect()
            if name not in text_cols and cardinality > MAX_NUMBER_CATEGORIES
        )
        categories = tuple(name for name in non_id_df.columns if name not in numeric)
        return cls(numeric, categories, tuple(identifiers))

    @property
    def all(self) -> tuple[str, ...]:
        return (*self.identifiers, *self.categories, *self.numeric)


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, columns, distinct rows and duplicates."""
    row_frequencies = (
        nullify_non_finite(df).groupBy(*df.columns).agg(count("*").alias("_copies"))
    )
    row_count = zeroifnull(F.sum("_copies"))
    return row_frequencies.agg(
        row_count.alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("distinct_rows"),
        (row_count - count("*")).alias("duplicate_rows"),
    )


def class_totals(
    df: DataFrame, group_cols: Sequence[str], label: str = LABEL, amount: str = "amount"
) -> DataFrame:
    """Return row count, row share and total amount per group and class (fraud/legit/unlabelled)."""
    class_name = when(col(label) == 1, "fraud").when(col(label) == 0, "legit")
    row_share = count("*") / F.sum(count("*")).over(Window.partitionBy(*group_cols))
    return df.groupBy(
        *group_cols, class_name.otherwise("unlabelled").alias("class_name")
    ).agg(
        count("*").alias("row_count"),
        row_share.alias("row_share"),
        coalesce(F.sum(finite(amount)), lit(0.0)).alias("amount_sum"),
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column, including missing values.

    Values are stored by type in ``whole`` (integral), ``number`` (fractional) or ``text`` (other).
    """
    stack_args = []
    for field in df.schema:
        integral = fractional = text = lit(None)
        if isinstance(field.dataType, IntegralType):
            integral = col(field.name)
        elif isinstance(field.dataType, FractionalType):
            fractional = finite(field.name)
        else:
            text = col(field.name)
        stack_args += [
            lit(field.name),
            integral.cast("long"),
            fractional.cast("double"),
            text.cast("string"),
        ]
    keys = [COLUMN, *VALUE_COLUMNS]
    stacked = df.select(stack(lit(len(df.columns)), *stack_args).alias(*keys))
    return stacked.groupBy(*keys).agg(count("*").alias("value_count"))


def column_profile(counts: DataFrame, schema: StructType) -> DataFrame:
    """Compute each column's completeness, cardinality and kind from its ``value_counts``."""
    is_present = _is_present()
    frequency = col("value_count")
    present_count = F.sum(when(is_present, frequency).otherwise(0))
    cardinality = count_if(is_present)
    is_low_cardinality = (cardinality <= MAX_TEXT_CATEGORIES) | (
        cardinality * MIN_TEXT_REPEATS <= present_count
    )
    is_text = col(COLUMN).isin(*text_columns(schema))
    kind = (
        when(is_text, when(is_low_cardinality, "categorical").otherwise("text"))
        .when((cardinality == 2) & (count_if(_as_double().isin(0, 1)) == 2), "boolean")
        .when(cardinality <= MAX_NUMBER_CATEGORIES, "categorical")
        .otherwise("numeric")
    )
    zero_counts = [(name, 0) for name in schema.names]
    placeholders = create_small_table(
        counts.sparkSession, zero_counts, f"{COLUMN} string, value_count long"
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(COLUMN)
        .agg(
            present_count.alias("present_count"),
            (F.sum(frequency) - present_count).alias("missing_count"),
            cardinality.alias("distinct_count"),
            kind.alias("column_kind"),
        )
    )


def text_columns(schema: StructType) -> list[str]:
    """Return the non-numeric columns, which ``value_counts`` reports as text."""
    return [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]


def top_values(
    counts: DataFrame, roles: ColumnRoles, top_n: int = TOP_VALUES
) -> DataFrame:
    """Return each column's most frequent values, and each numeric column's smallest and largest.

    Cheap bounds prune nearly all values before ranking. Spark also applies the rank filter before
    the shuffle, so each task shuffles only its local top N.
    """
    non_null = counts.filter(_is_present())
    is_numeric = col(COLUMN).isin(*roles.numeric)
    value = _as_double()
    may_be_small = ~(value > col("low")).eqNullSafe(True)
    may_be_large = ~(value < col("high")).eqNullSafe(True)
    # Ties are broken by value, so a value that occurs once qualifies only if among the smallest.
    may_be_frequent = (col("value_count") >= greatest("often", lit(2))) | may_be_small
    candidate_lists = array(
        when(may_be_frequent, "frequent"),
        when(is_numeric & may_be_small, "smallest"),
        when(is_numeric & may_be_large, "largest"),
    )
    is_largest = col("list_name") == "largest"
    rank_window = Window.partitionBy(COLUMN, "list_name").orderBy(
        when(col("list_name") == "frequent", col("value_count")).desc(),
        when(is_largest, col("whole")).desc(),
        when(is_largest, col("number")).desc(),
        *VALUE_COLUMNS,
    )
    top_ranked = (
        non_null.join(_mark_as_small_table(_top_value_bounds(non_null, top_n)), COLUMN)
        .withColumn("list_name", explode(candidate_lists))
        .filter(col("list_name").isNotNull())
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= top_n)
    )
    is_identifier = col(COLUMN).isin(*roles.identifiers)
    number_as_text = coalesce(col("whole").cast("string"), col("number").cast("string"))
    return top_ranked.select(
        COLUMN,
        "list_name",
        "list_rank",
        coalesce("text", when(is_identifier, number_as_text)).alias("text_value"),
        when(~is_identifier, _as_double()).alias("number_value"),
        "value_count",
        (col("value_count") / col("total")).alias("value_share"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact percentiles, sample moments and zero counts per column; null if undefined."""
    percentiles_by_col = column_percentiles(
        df, columns, [percent / 100 for percent in PERCENTILES.values()]
    )
    percentiles = create_small_table(
        df.sparkSession,
        [
            (name, *percentiles_by_col.get(name, [None] * len(PERCENTILES)))
            for name in columns
        ],
        ", ".join([f"{COLUMN} string", *(f"{name} double" for name in PERCENTILES)]),
    )
    n = count("value").cast("double")
    has_variance = ~is_constant("value")
    variance = when(n > 1, when(has_variance, var_samp("value")).otherwise(0.0))
    skewness = try_divide(F.skewness("value") * sqrt(n * (n - 1)), n - 2)
    kurtosis = try_divide(
        ((n + 1) * F.kurtosis("value") + 6) * (n - 1), (n - 2) * (n - 3)
    )
    moments = (
        stack_numbers(df, columns, COLUMN)
        .groupBy(COLUMN)
        .agg(
            count("value").alias("value_count"),
            count_if(col("value") == 0).alias("zero_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
            exact_mean("value").alias("mean_value"),
            variance.alias("variance_value"),
            when(has_variance & (n > 2), skewness).alias("skewness_value"),
            when(has_variance & (n > 3), kurtosis).alias("kurtosis_value"),
        )
    )
    return percentiles.join(_mark_as_small_table(moments), COLUMN, "left").selectExpr(
        COLUMN,
        "zeroifnull(value_count) AS value_count",
        "zeroifnull(zero_count) AS zero_count",
        "min_value",
        *PERCENTILES,
        "max_value",
        "max_value - min_value AS value_range",
        "p75 - p25 AS iqr",
        "sum_value",
        "mean_value",
        "variance_value",
        "sqrt(variance_value) AS std_value",
        "skewness_value",
        "kurtosis_value",
    )


def histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant column has a single bin."""
    values = stack_numbers(df, columns, COLUMN).dropna()
    stats = (
        values.groupBy(COLUMN).agg(F.min("value"), F.max("value"), count("*")).collect()
    )
    bin_rows = []
    bin_exprs = dict.fromkeys(columns, lit(None).cast("int"))
    for name, low, high, total in stats:
        starts = [
            low + n * (high - low) / num_bins
            for n in range(num_bins if low < high else 1)
        ]
        edges = enumerate(pairwise([*starts, high]))
        bin_rows += [
            (name, bin_no, lower, upper, total) for bin_no, (lower, upper) in edges
        ]
        bin_idx = floor((finite(name) - low) * num_bins / ((high - low) or 1)).cast(
            "int"
        )
        bin_exprs[name] = when(bin_idx >= num_bins, num_bins - 1).otherwise(bin_idx)

    binned = stack_columns(df, bin_exprs, COLUMN).withColumnRenamed("value", "bin_no")
    bin_counts = broadcast(binned.groupBy(COLUMN, "bin_no").count())
    schema = (
        f"{COLUMN} string, bin_no int, lower_edge double, upper_edge double, total long"
    )
    return (
        create_small_table(df.sparkSession, bin_rows, schema)
        .join(bin_counts, [COLUMN, "bin_no"], "left")
        .withColumn("value_count", zeroifnull("count"))
        .withColumn("value_share", col("value_count") / col("total"))
        .drop("count", "total")
    )


def class_means(df: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute each column's mean separately for fraudulent and legitimate rows."""
    return (
        stack_numbers(df.withColumn("_label", col(label)), columns, COLUMN, ["_label"])
        .groupBy(COLUMN)
        .agg(
            expr("avg(value) FILTER (WHERE _label = 1) AS fraud_mean"),
            expr("avg(value) FILTER (WHERE _label = 0) AS legit_mean"),
        )
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's cardinality with HyperLogLog, in one scan with minimal shuffle.

    Per-partition sketches are merged in two stages so that no single reducer receives them all.
    """
    partial_aggs, estimates = [], []
    for i, name in enumerate(df.columns):
        hashed = when(col(name).isNotNull(), xxhash64(name))
        partial_aggs.append(
            hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(f"sketch_{i}")
        )
        partial_aggs.append(count(name).alias(f"present_{i}"))
        present_count = zeroifnull(F.sum(f"present_{i}"))
        hll_estimate = hll_sketch_estimate(hll_union_agg(f"sketch_{i}"))
        estimates.append(
            struct(
                lit(name).alias(COLUMN),
                present_count.alias("present_count"),
                least(hll_estimate, present_count).alias("distinct_estimate"),
            )
        )
    merge_group = floor(spark_partition_id() / SKETCHES_PER_MERGE)
    merged = nullify_non_finite(df).groupBy(merge_group).agg(*partial_aggs)
    return merged.agg(array(*estimates).alias("estimates")).select(inline("estimates"))


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = tuple(PERCENTILES.values()),
) -> DataFrame:
    """Estimate each column's percentiles with KLL sketches, in one scan with minimal shuffle."""
    probabilities = [percent / 100 for percent in percents]
    return (
        sketch_quantiles(df, [finite(name) for name in columns], probabilities)
        .select(
            lit(list(columns))[col("place")].alias(COLUMN), "value_count", "quantiles"
        )
        .select("*", posexplode(lit(list(percents))).alias("place", "percentile_no"))
        .selectExpr(
            COLUMN, "percentile_no", "value_count", "quantiles[place] AS estimate"
        )
    )


def _top_value_bounds(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each column's ``total`` and its top-N pruning bounds: ``low``, ``high`` and ``often``.

    Values are hashed into ``top_n`` buckets, each giving a minimum, a maximum and a highest
    frequency. A value that ranks behind the best of every bucket cannot be in the top N. The bounds
    are null if any bucket is empty.
    """
    bucket = pmod(xxhash64(*VALUE_COLUMNS), lit(top_n))
    bucket_stats = counts.groupBy(COLUMN, bucket).agg(
        F.sum("value_count").alias("total"),
        F.min(_as_double()).alias("low"),
        F.max(_as_double()).alias("high"),
        F.max("value_count").alias("often"),
    )
    bounds = {"low": F.max("low"), "high": F.min("high"), "often": F.min("often")}
    return bucket_stats.groupBy(COLUMN).agg(
        F.sum("total").alias("total"),
        *[
            when(count("*") == top_n, bound).alias(name)
            for name, bound in bounds.items()
        ],
    )


def _mark_as_small_table(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table whose size depends only on the number of profiled columns."""
    return broadcast(df)


def _is_present() -> Column:
    return expr("whole IS NOT NULL OR number IS NOT NULL OR text IS NOT NULL")


def _as_double() -> Column:
    return expr("coalesce(number, double(whole))")
