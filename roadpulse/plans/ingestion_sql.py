"""DuckDB reference queries for the ingestion jobs."""

from roadpulse.plans.shared_sql import union
from roadpulse.sources.schemas import (
    DRIVER_KINDS,
    FILE_KINDS,
    SENSOR_KINDS,
    get_file_schema,
)

_PATTERNS = {
    "bigint": ("BIGINT", r"[+-]?[0-9]+"),
    "double": ("DOUBLE", r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d([.]\d{1,6})?",
    ),
    "string": ("VARCHAR", "(?s).*"),
}


def _split_fields_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _cast_field_sql(field: str, data_type: str) -> str:
    sql_type, pattern = _PATTERNS[data_type]
    return f"IF(regexp_full_match({field}, '{pattern}'), TRY_CAST({field} AS {sql_type}), NULL)"


_FILES_AND_LINES = f"""
WITH files AS (
    SELECT *, string_split_regex(content, '\\r?\\n') AS texts, {_split_fields_sql("texts[1]")} AS header
    FROM csv_uploads),
lines AS (
    SELECT file_id, kind, header,
           list_transform({_split_fields_sql("line")}, lambda g: IF(g IN ('', 'NaN'), NULL, g)) AS fields
    FROM (SELECT file_id, kind, header, unnest(texts[2:]) AS line FROM files) WHERE line != '')"""


def _accepted_lines_sql(kind: str) -> str:
    schema = get_file_schema(kind)
    raw_exprs = {
        field: f"fields[{ordinal}]" for ordinal, field in enumerate(schema, start=1)
    }
    select_list = ", ".join(
        f"{_cast_field_sql(expr, field.dataType.simpleString())} AS {field.name}"
        for field, expr in raw_exprs.items()
    )
    casts_valid = " AND ".join(
        f"({expr} IS NULL) = ({f.name} IS NULL)" for f, expr in raw_exprs.items()
    )
    return f"""
    SELECT file_id, kind, {select_list} FROM lines
    WHERE kind = '{kind}' AND header = {schema.names} AND len(fields) = len(header) AND {casts_valid}"""


ACCEPTED_SENSOR_LINES = f"""{_FILES_AND_LINES}
SELECT * EXCLUDE (file_id) FROM ({union(_accepted_lines_sql, SENSOR_KINDS)})"""

ACCEPTED_DRIVER_LINES = f"""{_FILES_AND_LINES}
SELECT * EXCLUDE (file_id) FROM ({union(_accepted_lines_sql, DRIVER_KINDS)})"""

_HEADERS = " ".join(
    f"WHEN '{kind}' THEN {get_file_schema(kind).names}" for kind in FILE_KINDS
)

UPLOAD_AUDIT = f"""{_FILES_AND_LINES},
statuses AS (
    SELECT file_id, kind, min(file_id) OVER (PARTITION BY kind, content) AS first_file_id,
           CASE WHEN kind NOT IN {tuple(FILE_KINDS)} THEN 'unknown_kind'
                WHEN coalesce(content, '') = '' THEN 'empty'
                WHEN header != CASE kind {_HEADERS} END THEN 'bad_header'
                ELSE 'loaded' END AS status
    FROM files),
widths AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (len(fields) != len(header)) AS wrong
    FROM lines JOIN statuses USING (file_id) WHERE status = 'loaded' GROUP BY file_id),
good AS (SELECT file_id, count(*) AS taken FROM ({union(_accepted_lines_sql, FILE_KINDS)}) GROUP BY file_id)
SELECT file_id, kind, status, coalesce(taken, 0) AS accepted, coalesce(wrong, 0) AS bad_width,
       coalesce(n, 0) - accepted - bad_width AS bad_value, first_file_id
FROM statuses LEFT JOIN widths USING (file_id) LEFT JOIN good USING (file_id)"""

INFERRED_TYPES = f"""{_FILES_AND_LINES},
names AS (SELECT file_id, generate_subscripts(header, 1) AS ordinal, unnest(header) AS column_name
          FROM files WHERE content != ''),
cells AS (SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS cell,
                 1 AS one
          FROM lines WHERE len(fields) = len(header))
SELECT file_id, ordinal::INT AS ordinal, column_name,
       CASE WHEN count(one) = 0 THEN 'string'
            WHEN count({_cast_field_sql("cell", "bigint")}) = count(one) THEN 'bigint'
            WHEN count({_cast_field_sql("cell", "double")}) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(one) - count(cell) AS n_nulls
FROM names LEFT JOIN cells USING (file_id, ordinal) GROUP BY file_id, ordinal, column_name"""
