"""Write an exploratory data analysis report as a folder of tables."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from txnrisk.columns import LABEL
from txnrisk.functions.numbers import nullify_non_finite
from txnrisk.operators import associations, profile
from txnrisk.operators.profile import COLUMN, ColumnRoles
from txnrisk.session import run_concurrently
from txnrisk.sources.formats import require_columns
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.workspace import materialize


def write_report(
    df: DataFrame, roles: ColumnRoles, output: JobOutput, label: str = LABEL
) -> DataFrame:
    """Save all profiles and associations of the columns in ``roles``, and return the overview.

    The overview has one row per column with its completeness, summary statistics and association
    with the label. Statistics are null for text and identifier columns.
    """
    if label not in roles.categories or not roles.numeric:
        raise ValueError(
            f"A report needs the category {label!r} and at least one numeric column"
        )
    clean_df = nullify_non_finite(require_columns(df, roles.all).select(*roles.all))
    text_cols = profile.text_columns(clean_df.schema)
    numeric_cols = [
        name for name in (*roles.categories, *roles.numeric) if name not in text_cols
    ]

    def write_frequencies() -> DataFrame:
        counts_df = materialize(profile.value_counts(clean_df))
        tables = {
            "profile_columns": profile.column_profile(counts_df, clean_df.schema),
            "profile_top_values": profile.top_values(counts_df, roles),
        }
        return output.save_all(tables)["profile_columns"].drop("column_kind")

    def write_statistics() -> DataFrame:
        stats_df = materialize(profile.numeric_profile(clean_df, numeric_cols))
        output.save(
            "profile_numeric", stats_df.filter(col(COLUMN).isin(*roles.numeric))
        )
        return stats_df.selectExpr(
            COLUMN,
            "min_value",
            "max_value",
            "mean_value",
            "p50 AS median_value",
            "std_value",
        )

    def write_class_means() -> DataFrame:
        return output.save(
            "class_means", profile.class_means(clean_df, numeric_cols, label)
        )

    def write_correlations() -> DataFrame:
        pairs = [*combinations(sorted(numeric_cols), 2), (label, label)]
        correlations_df = materialize(associations.correlations(clean_df, pairs))
        a, b = col("column_a"), col("column_b")
        output.save("assoc_pearson", correlations_df.filter(a != b))
        return correlations_df.filter((a == label) | (b == label)).select(
            when(a == label, b).otherwise(a).alias(COLUMN),
            col("correlation").alias("label_correlation"),
        )

    def write_other_tables() -> None:
        tables = {
            "profile_table": profile.table_profile(clean_df),
            "profile_histogram": profile.histograms(clean_df, roles.numeric),
            "assoc_correlation_ratio": associations.correlation_ratios(
                clean_df, roles.categories, roles.numeric
            ),
        }
        categorical_cols = [*roles.identifiers, *roles.categories]
        if len(categorical_cols) > 1:
            tables["assoc_uncertainty"] = associations.uncertainty_coefficients(
                clean_df, categorical_cols
            )
        output.save_all(tables)

    overview_df, *summary_dfs, _ = run_concurrently(
        output.spark,
        write_frequencies,
        write_statistics,
        write_class_means,
        write_correlations,
        write_other_tables,
    )
    for summary_df in summary_dfs:
        overview_df = overview_df.join(broadcast(summary_df), COLUMN, "left")
    return output.save("overview", overview_df)
