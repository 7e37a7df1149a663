"""DuckDB SQL equivalents of the queries in `fillgate.queries.csv_files`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from fillgate.functions.csv_text import MISSING_TOKENS
from fillgate.queries.shared_sql import (
    ANY_NEGATIVE_PRICE,
    COUNTRIES,
    FEATURES,
    IS_COMPLETE,
    MEASURES,
    OUTLIER_RULE,
    RATIOS,
    SUMMARY,
    any_null,
    count_where,
    fill_nulls,
    negative_rule,
    repair_countries,
    with_features,
    with_p99,
    with_ratios,
    with_share,
)

_FIELD = '("([^"]|"")*"|[^",]*)'
_NUMBER = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *"
_PRICE_KEYS = {"index_name": "Index Name", "trade_date": "Date"}
_PRICES = {"open": "Open", "high": "High", "low": "Low", "close": "Close"}
_REQUIRED = {
    "price_csv_lines": [*_PRICE_KEYS.values(), *_PRICES.values()],
    "country_csv_lines": list(MEASURES),
}


def _null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def _split_fields(table: str) -> str:
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] END AS fields
    FROM {table} WHERE NOT regexp_full_match(line_text, ' *'))"""


def _headers(table: str) -> str:
    return f"""(
    SELECT file_name, line_seq AS header_seq, coalesce(fields, []) AS header
    FROM (SELECT DISTINCT file_name FROM {table}) LEFT JOIN (
        FROM {_split_fields(table)} QUALIFY line_seq = min(line_seq) OVER (PARTITION BY file_name)
    ) USING (file_name))"""


def _data_lines(table: str) -> str:
    return f"""(
    SELECT *, fields IS NULL OR len(fields) > len(header) AS malformed
    FROM {_split_fields(table)} JOIN {_headers(table)} USING (file_name) WHERE line_seq > header_seq)"""


def _accepted_rows(
    table: str, text_columns: Mapping[str, str], numeric_columns: Mapping[str, str]
) -> str:
    positions = {
        name: f"list_position(header, '{field}')"
        for name, field in (text_columns | numeric_columns).items()
    }
    field_exprs = ", ".join(
        f"{_null_if_missing(f'fields[{position}]')} AS {name}"
        for name, position in positions.items()
    )
    mapped_positions = ", ".join(
        f"coalesce({position}, 0)" for position in positions.values()
    )
    numeric_checks = " AND ".join(
        f"coalesce(regexp_full_match({name}, '{_NUMBER}'), true)"
        for name in numeric_columns
    )
    numeric_casts = ", ".join(
        f"try_cast(ltrim(trim({name}), '+') AS DOUBLE) AS {name}"
        for name in numeric_columns
    )
    return f"""(
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_seq) AS row_no,
        {", ".join(text_columns)}, {numeric_casts}, [header[i] FOR i IN rest] AS other_names,
        [{_null_if_missing("fields[i]")} FOR i IN rest] AS other_values
    FROM (SELECT *, {field_exprs}, [i FOR i IN range(1, len(header) + 1) IF i NOT IN ({mapped_positions})] AS rest
          FROM {_data_lines(table)} WHERE NOT malformed)
    WHERE {numeric_checks})"""


def _country_results(
    cleaned_sql: str, lacks_other: str, extra_rules: Sequence[tuple[str, str]]
) -> str:
    has_missing_value = f"""{any_null([*MEASURES, "gdp_per_capita", "population_density"])}
        OR (list_contains(header, 'region') AND regional_gdp_ratio IS NULL) OR {lacks_other}"""
    rules = [
        (count_where(has_missing_value), "Error: Missing values detected."),
        *map(negative_rule, MEASURES),
        *extra_rules,
    ]
    messages = ", ".join(
        f"if({violations} > 0, '{message}', NULL)" for violations, message in rules
    )
    return f"""
    WITH files AS (SELECT *, list_has_all(header, {list(MEASURES)}) AS usable
                   FROM {_headers("country_csv_lines")}),
    runs AS (
        SELECT file_name, nullif(concat_ws(chr(10), {messages}), '') AS failures, {SUMMARY}
        FROM {cleaned_sql} JOIN files USING (file_name) GROUP BY file_name),
    outcomes AS (
        SELECT *, total_countries IS NULL AS is_empty FROM files LEFT JOIN runs USING (file_name))
    SELECT file_name, 'passed' AS status, 'Validation passed. No errors found.' AS report,
        if(is_empty, 0, total_countries) AS total_countries,
        avg_gdp_per_capita, avg_population_density, if(is_empty, 0, total_gdp) AS total_gdp,
        if(is_empty, 0, total_population) AS total_population
    FROM outcomes WHERE usable AND failures IS NULL
    UNION ALL BY NAME SELECT file_name, 'failed' AS status, failures AS report
    FROM outcomes WHERE usable AND failures IS NOT NULL
    UNION ALL BY NAME SELECT file_name, 'missing_columns' AS status FROM files WHERE NOT usable"""


_PRICE_ROWS = _accepted_rows("price_csv_lines", _PRICE_KEYS, _PRICES)
_COUNTRY_ROWS = _accepted_rows(
    "country_csv_lines", {"region": "region"}, {m: m for m in MEASURES}
)
_CLEANED_PRICES = fill_nulls(
    _PRICE_ROWS, [*_PRICE_KEYS, *_PRICES], "PARTITION BY file_name ORDER BY row_no"
)

SCANNED_PRICES = f"SELECT * EXCLUDE (other_names, other_values) FROM {_PRICE_ROWS}"
SCANNED_COUNTRIES = f"SELECT * FROM {_COUNTRY_ROWS}"

HEADER_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, file_name, header AS available_columns,
        [name FOR name IN {required_columns} IF NOT list_contains(header, name)] AS absent_columns,
        list_has_all(header, {required_columns}) AS accepted, list_contains(header, 'region') AS has_region,
        coalesce(lines, 0) AS data_lines, coalesce(broken, 0) AS malformed_lines
    FROM {_headers(table)} LEFT JOIN (
        SELECT file_name, count(*) AS lines, count(*) FILTER (malformed) AS broken
        FROM {_data_lines(table)} GROUP BY file_name) USING (file_name)"""
    for table, required_columns in _REQUIRED.items()
)

COLUMN_TYPES = " UNION ALL ".join(rf"""
    SELECT '{table}' AS table_name, file_name, column_no::INT AS column_no, column_name,
        CASE WHEN count(line_seq) = 0 OR bool_or(NOT regexp_full_match(cell, '{_NUMBER}'))
                 THEN 'string'
             WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *'))
                 = count(*) THEN 'bigint'
             ELSE 'double' END AS inferred_type,
        count(line_seq) - count(cell) AS missing_count
    FROM (
        SELECT *, {_null_if_missing("fields[column_no]")} AS cell
        FROM (SELECT file_name, unnest(header) AS column_name,
                  generate_subscripts(header, 1) AS column_no FROM {_headers(table)})
        LEFT JOIN (FROM {_data_lines(table)} WHERE NOT malformed) USING (file_name))
    GROUP BY file_name, column_no, column_name""" for table in _REQUIRED)

_TEXT_READ_BACK = ", ".join(
    f"{_null_if_missing(name)} AS {name}"
    for name in ("country_name", "region", "income_group", "source_note")
)
EXPORTED_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY row_seq) AS row_no,
    * EXCLUDE (row_seq) REPLACE ({_TEXT_READ_BACK})
FROM {COUNTRIES}"""

PRICE_FILE_VERDICTS = f"""
SELECT file_name, coalesce(n, 0) AS accepted_rows,
    coalesce(lines, 0) - accepted_rows AS rejected_lines,
    coalesce(gaps, 0) AS missing_rows, coalesce(negatives, 0) AS negative_rows,
    coalesce(repeats, 0) AS duplicate_rows,
    missing_rows + negative_rows + duplicate_rows = 0 AS published
FROM {_headers("price_csv_lines")}
LEFT JOIN (SELECT file_name, count(*) AS lines FROM {_data_lines("price_csv_lines")} GROUP BY 1)
    USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS n, {count_where(any_null([*_PRICE_KEYS, *_PRICES]))} AS gaps,
        {count_where(ANY_NEGATIVE_PRICE)} AS negatives,
        count(*) - count(DISTINCT [index_name, trade_date]) AS repeats
    FROM {_CLEANED_PRICES} GROUP BY file_name) USING (file_name)"""

FEATURES_OF_PASSING_FILES = f"""
SELECT file_name, index_name, trade_date, {FEATURES}
FROM {with_features(_CLEANED_PRICES, "PARTITION BY file_name, index_name ORDER BY row_no")}
WHERE file_name IN (SELECT file_name FROM ({PRICE_FILE_VERDICTS}) WHERE published)"""

STRICT_FILE_RESULTS = _country_results(
    with_p99(
        with_share(
            with_ratios(f"(FROM {_COUNTRY_ROWS} WHERE {IS_COMPLETE})"),
            "file_name, region",
        ),
        "PARTITION BY file_name",
    ),
    lacks_other="list_count(other_values) < len(other_values)",
    extra_rules=[OUTLIER_RULE],
)

REPAIR_FILE_RESULTS = _country_results(
    f"""(
    SELECT *, file_name IN (
        SELECT file_name FROM (
            SELECT file_name, unnest(other_values) AS cell,
                generate_subscripts(other_values, 1) AS place
            FROM {_COUNTRY_ROWS})
        GROUP BY file_name, place HAVING count(cell) = 0) AS has_empty_column
    FROM {repair_countries(_COUNTRY_ROWS, ["region"], "row_no", "file_name")})""",
    lacks_other="has_empty_column",
    extra_rules=[],
)

_OTHERS_FILLED = f"""(
    SELECT * REPLACE (coalesce(cells, []) AS other_values) FROM {_COUNTRY_ROWS} LEFT JOIN (
        SELECT file_name, row_no, list(cell ORDER BY place) AS cells FROM (
            SELECT file_name, row_no, place, coalesce(
                last_value(cell IGNORE NULLS) OVER w,
                first_value(cell IGNORE NULLS) OVER (
                    w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cell
            FROM (SELECT file_name, row_no, unnest(other_values) AS cell,
                      generate_subscripts(other_values, 1) AS place FROM {_COUNTRY_ROWS})
            WINDOW w AS (PARTITION BY file_name, place ORDER BY row_no))
        GROUP BY file_name, row_no) USING (file_name, row_no))"""
_CLEANED_COUNTRIES = {
    "strict": with_share(
        with_ratios(f"(FROM {_COUNTRY_ROWS} WHERE {IS_COMPLETE})"), "file_name, region"
    ),
    "repair": repair_countries(_OTHERS_FILLED, ["region"], "row_no", "file_name"),
}

CLEANED_COUNTRY_FILES = " UNION ALL ".join(
    f"""
    SELECT file_name, '{policy}' AS policy,
        row_number() OVER (PARTITION BY file_name ORDER BY row_no) AS row_no,
        header || [name FOR name IN {list(RATIOS)}[:2 + list_contains(header, 'region')::INT]
                   IF NOT list_contains(header, name)] AS header,
        region, {", ".join([*MEASURES, *RATIOS])}, other_values
    FROM {cleaned_sql} JOIN {_headers("country_csv_lines")} USING (file_name)
    WHERE list_has_all(header, {list(MEASURES)})"""
    for policy, cleaned_sql in _CLEANED_COUNTRIES.items()
)

_PASSING_FILES = {
    "price_csv_lines": f"""
        SELECT file_name FROM ({PRICE_FILE_VERDICTS}) WHERE published EXCEPT
        SELECT file_name FROM {_PRICE_ROWS}
        WHERE row_no = 1 AND list_count(other_values) < len(other_values)""",
    "country_csv_lines": f"SELECT file_name FROM ({REPAIR_FILE_RESULTS}) WHERE status = 'passed'",
}
_NUMERIC = {
    "price_csv_lines": list(_PRICES.values()),
    "country_csv_lines": list(MEASURES),
}

FILE_OUTCOMES = " UNION ALL ".join(f"""(
    WITH places AS (
        SELECT line_seq, row_number() OVER (PARTITION BY file_name ORDER BY line_seq) AS place
        FROM {table}),
    faults AS (
        SELECT file_name, count(*) AS lines, min(place) FILTER (malformed) AS broken,
            min(place) FILTER (NOT malformed AND len(words) > 0) AS bad_number_line,
            arg_min(words[1], place) FILTER (NOT malformed AND len(words) > 0) AS bad_number_column
        FROM (SELECT *, [header[i] FOR i IN range(1, len(header) + 1)
                  IF header[i] IN {_NUMERIC[table]} AND list_position(header, header[i]) = i
                      AND NOT regexp_full_match({_null_if_missing("fields[i]")}, '{_NUMBER}')] AS words
              FROM {_data_lines(table)} JOIN places USING (line_seq))
        GROUP BY file_name),
    findings AS (
        SELECT *, if(len(header) = 0, place, broken) AS malformed_line,
            coalesce(malformed_line, bad_number_line) IS NULL AND list_has_all(header, {required_columns})
                AS sound
        FROM {_headers(table)} LEFT JOIN faults USING (file_name)
        LEFT JOIN places ON line_seq = header_seq)
    SELECT '{table}' AS table_name, file_name,
        CASE WHEN NOT sound THEN 'refused'
             WHEN file_name IN ({_PASSING_FILES[table]}) THEN 'passed' ELSE 'failed' END AS status,
        malformed_line, bad_number_line, bad_number_column,
        if(sound, coalesce(lines, 0), NULL) AS cleaned_rows
    FROM findings)""" for table, required_columns in _REQUIRED.items())
