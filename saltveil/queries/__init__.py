"""Predefined queries over a folder of extracts, each a function of ``(spark, folder)``.

They apply the library's operators and jobs to the shop dataset. Queries that write data use a temporary
location under the shared checkpoint directory and return the output read back from it.

Where a result is deterministic, ``sql/<name>.sql`` is an independent reference implementation in DuckDB SQL,
and the tests compare the two. For queries that generate random salts, the SQL covers the deterministic columns.
"""

from importlib.resources import files


def expected_sql(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
