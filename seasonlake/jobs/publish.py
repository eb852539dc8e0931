"""Publish the standard reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from seasonlake.catalog import Catalog
from seasonlake.functions.frames import create_values_df, union_all
from seasonlake.model import DEFAULT_REPORT_YEAR, DEFAULT_THEME
from seasonlake.operators.reports import build_standard_reports
from seasonlake.session import run_concurrently

_COUNT_COLUMNS = ("total", "anime_count")


def publish_reports(
    catalog: Catalog,
    output_dir: str,
    year: int = DEFAULT_REPORT_YEAR,
    theme: str = DEFAULT_THEME,
) -> dict[str, DataFrame]:
    """Write each report as Parquet to its own subdirectory, overwriting any previous output.

    All reports read the same ``catalog`` snapshot. Returns the reports read back from storage.
    """
    spark = catalog.anime.sparkSession
    reports = build_standard_reports(catalog, year, theme)

    def publish_report(name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        reports[name].write.parquet(path, mode="overwrite")
        return spark.read.schema(reports[name].schema).parquet(path)

    published_dfs = run_concurrently(
        spark, [partial(publish_report, name) for name in reports]
    )
    return dict(zip(reports, published_dfs, strict=True))


def compute_report_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Compute each report's ``row_count`` and, if it has a count column, its ``total``."""
    count_cols = {
        name: column
        for name, report_df in reports.items()
        for column in report_df.columns
        if column in _COUNT_COLUMNS
    }
    counts_df = union_all(
        report_df.select(
            lit(name).alias("report"),
            (col(count_cols[name]) if name in count_cols else lit(0)).alias("count"),
        )
        for name, report_df in reports.items()
    )
    report_names_df = create_values_df(counts_df.sparkSession, "report", reports)
    total = when(col("report").isin(*count_cols), coalesce(F.sum("count"), lit(0)))
    return (
        union_all([counts_df, report_names_df])
        .groupBy("report")
        .agg(count("count").alias("row_count"), total.alias("total"))
    )
