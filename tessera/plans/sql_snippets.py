"""DuckDB expressions shared by the reference SQL of several jobs.

They restate, in DuckDB's dialect, the parsing rules the Spark expressions in
``tessera.functions`` implement, so tests can check a job against an
independent engine.
"""


def whole_number_sql(col: str) -> str:
    """Text count to BIGINT: trimmed, empty is 0, decimal text gives its whole part, else NULL."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN {t} = '' THEN CAST(0 AS BIGINT) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN "
        f"(CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * "
        f"COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), '') AS BIGINT), 0) "
        f"ELSE NULL END)")


def percent_sql(num: str, den: str) -> str:
    """``num / den * 100`` as a double, NULL when ``den`` is 0 or either is NULL."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"
