"""CSV extracts for dashboards, each written as a single sorted file with a header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillwatch.sources.files import HadoopFileSystem

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(
    report: DataFrame, export_dir: str, name: str, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Write a report to `<export_dir>/<name>.csv` and read it back as a DataFrame.

    Nulls are written as empty fields and empty strings as `""`. Only the final write runs in a single
    task; upstream stages remain parallel. Other files in the folder are not modified.
    """
    spark = report.sparkSession
    fs = HadoopFileSystem(spark, export_dir)
    path = f"{export_dir.rstrip('/')}/{name}.csv"
    with fs.work_folder(export_dir, "draft") as staging_dir:
        report.repartition(1).sortWithinPartitions(*sort_columns).write.csv(
            f"{staging_dir}/rows", **_CSV_OPTIONS
        )
        fs.copy(fs.first_match(f"{staging_dir}/rows/part-*.csv"), path)
    # Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
    return spark.read.schema(report.schema).csv(
        path, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
