"""DuckDB SQL fragments shared by the reference queries of the jobs.

The jobs are Spark code; these fragments let each job state its expected answer as an
independent SQL query over the same tables (views named after the tables), used by the tests.
"""

# Activity time text -> UTC timestamp; the layout of habitcast.functions.times.ACTIVITY_TIME_REGEX.
PARSE_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '(?s).{{3}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}') "
    "THEN timezone('UTC', try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y')) END"
)

# Cell bytes -> text with U+FFFD for the bytes that can never occur in UTF-8 (C0, C1, F5-FF).
DECODE_SQL = (
    "decode(unhex(replace(regexp_replace(regexp_replace(hex({c}), '(..)', '\\1 ', 'g'), "
    "'(C0|C1|F5|F6|F7|F8|F9|FA|FB|FC|FD|FE|FF) ', 'EFBFBD ', 'g'), ' ', '')))"
)


def parse_time(col: str) -> str:
    return PARSE_TIME_SQL.format(c=col)


def decode(col: str) -> str:
    return DECODE_SQL.format(c=col)


# One row per stored activity with a parsed time and a valid tenant user key.
OBSERVATIONS_CTE = (
    "obs AS (SELECT * FROM (SELECT DISTINCT row_key, enterpriseid, userid, "
    + parse_time("created_at")
    + " AS ts FROM user_times WHERE enterpriseid IS NOT NULL AND userid IS NOT NULL "
    "AND strpos(enterpriseid, ':') = 0) WHERE ts IS NOT NULL)"
)

# Stored views with both ids, one per row key.
VIEWS_CTE = (
    "v AS (SELECT DISTINCT row_key, userid, productid FROM product_page_views "
    "WHERE userid IS NOT NULL AND productid IS NOT NULL)"
)


def cells_to_rows_sql(table: str, fields: list[str]) -> str:
    """Flat rows from a cell table's 'info' family, newest version per field, decoded."""
    picks = ", ".join(
        decode(f"arg_max(value, version) FILTER (WHERE qualifier = '{f}')") + f" AS {f}" for f in fields
    )
    return f"SELECT row_key, {picks} FROM {table} WHERE family = 'info' GROUP BY row_key"
