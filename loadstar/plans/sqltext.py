"""SQL fragments shared by the expected-result statements (DuckDB dialect)."""

DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
WHOLE_TEXT = r"^\s*([+-]?\d+)\s*$"


def number(col: str) -> str:
    """The decimal-text rule: trimmed number → DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{DECIMAL_TEXT}', 1) AS DOUBLE) END)")


def whole(col: str) -> str:
    return (f"(CASE WHEN regexp_matches({col}, '{WHOLE_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{WHOLE_TEXT}', 1) AS BIGINT) END)")


def p_date(col: str = "prt_path") -> str:
    return f"(CASE WHEN starts_with({col}, 'p_date=') THEN substr({col}, 8) ELSE {col} END)"


# One CSV field per match: a double-quoted field (a doubled quote inside) or
# unquoted text, each followed by the comma appended to the line.
CSV_FIELD = r'("(?:[^"]|"")*"|[^,]*),'


def csv_fields(line: str) -> str:
    """A staged line (trailing CR removed) → list of fields, '' and "" as NULL."""
    text = f"regexp_replace({line}, '\\r$', '')"
    return (f"list_transform(regexp_extract_all({text} || ',', '{CSV_FIELD}', 1), "
            "lambda x: CASE WHEN starts_with(x, '\"') THEN NULLIF(replace(x[2:-2], '\"\"', '\"'), '') "
            "ELSE NULLIF(x, '') END)")


def staged_rows(table: str, names: list[str], extra: str = "") -> str:
    """SELECT path, line_no, <names> for data lines of one staged table."""
    cols = ", ".join(f"f[{i}] AS {n}" for i, n in enumerate(names, start=1))
    return (f"SELECT path, line_no, {cols}{extra} FROM (SELECT path, line_no, file_mtime, "
            f"{csv_fields('line')} AS f FROM staged_lines "
            f"WHERE starts_with(path, 'stg.db/{table}/') AND line_no >= 1 "
            f"AND regexp_replace(line, '\\r$', '') <> '')")
