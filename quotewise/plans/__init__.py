"""End-to-end jobs. Each DataFrame-level function takes DataFrames and
parameters and returns a lazy DataFrame; each ``*_job`` function takes a
session and a folder of stored tables and runs the job with its defaults."""

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns, used as a test
    oracle over the same tables registered as views under their names."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def has_result_sql(name: str) -> bool:
    return resources.files(__name__).joinpath("sql", f"{name}.sql").is_file()
