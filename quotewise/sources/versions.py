"""Stored tables that a job rewrites whole while others read them.

A rewrite goes to a new folder beside the table. Spark adds the file
``_SUCCESS`` to it last, and readers take the newest folder that has one. So
they see all of the old rows or all of the new ones, also where folders cannot
be renamed, and a rewrite that stopped half-way is never read. Older versions
stay for whoever still reads them, until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.sources import sinks


def _versions_path(table: str) -> str:
    return f"{table.rstrip('/')}-versions"


def _numbers(spark: SparkSession, table: str) -> list[int]:
    names = sinks.list_subdirs(spark, _versions_path(table))
    return sorted((int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit()), reverse=True)


def current_path(spark: SparkSession, table: str) -> str:
    """Where to read the table, and where to append to it: its newest complete
    version, or the table's own folder if it was never rewritten."""
    for number in _numbers(spark, table):
        path = f"{_versions_path(table)}/v{number}"
        if sinks.path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return table


def replace_rows(df: DataFrame, table: str) -> str:
    """Make ``df`` the table's rows, stored by date, and return their folder.

    Rows appended while this runs would be lost: one job at a time may write. Of
    two rewrites at the same time, the one that starts to write later fails.
    """
    number = max(_numbers(df.sparkSession, table), default=0) + 1
    path = f"{_versions_path(table)}/v{number}"
    sinks.write_by_date(df, path, "error")
    return path
