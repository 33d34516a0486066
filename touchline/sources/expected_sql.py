"""DuckDB reference SQL that parses and casts the CSV downloads, used to build the expected ingestion results."""

from touchline.schema import MATCH_SCHEMA, SOURCE_HEADERS

# One row per line of each non-empty CSV download, with its parsed fields and the file's header.
LINES = r"""(
    SELECT *, first_value(Fields) OVER (PARTITION BY FileID ORDER BY LineNumber) AS Header
    FROM (
        SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(RawLine || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS Fields
        FROM (
            SELECT FileID, FileName, unnest(Lines) AS RawLine, generate_subscripts(Lines, 1) AS LineNumber
            FROM (SELECT *, regexp_split_to_array(Content, '\r?\n') AS Lines FROM source_files)
            WHERE FileName LIKE '%.csv' AND Content <> ''
        )
    )
)"""


def _headers_of_type(type_name: str) -> str:
    names = [
        field.name
        for field in MATCH_SCHEMA
        if field.dataType.simpleString() == type_name
    ]
    return ", ".join(
        f"'{header}'"
        for name in names
        for header in dict.fromkeys([name, SOURCE_HEADERS[name]])
    )


VALIDATED_LINES = rf"""(
    SELECT *, CASE WHEN len(Fields) <> len(Header) THEN 'field_count'
                   WHEN BadColumn IS NOT NULL THEN 'bad_value' END AS Reason
    FROM {LINES} LEFT JOIN (
        SELECT FileID, LineNumber, arg_min(Name, Number) AS BadColumn
        FROM (
            SELECT FileID, LineNumber, unnest(Header) AS Name, unnest(Fields) AS Field,
                   generate_subscripts(Fields, 1) AS Number
            FROM {LINES} WHERE len(Fields) = len(Header)
        )
        WHERE Field <> '' AND NOT CASE
            WHEN Name IN ({_headers_of_type("bigint")})
                THEN regexp_full_match(Field, '-?[0-9]+(\.0+)?') AND try_cast(Field AS BIGINT) IS NOT NULL
            WHEN Name IN ({_headers_of_type("double")})
                THEN regexp_full_match(Field, '[+-]?[0-9.]+([eE][+-]?[0-9][0-9]?)?')
                     AND try_cast(Field AS DOUBLE) IS NOT NULL
            WHEN Name = 'Date' THEN coalesce(try_cast(Field AS DATE)::VARCHAR = Field AND length(Field) = 10, false)
            ELSE true END
        GROUP BY ALL
    ) USING (FileID, LineNumber)
    WHERE LineNumber > 1 AND RawLine <> ''
)"""

_TYPED_COLUMNS = ",\n".join(
    f"try_cast(nullif(Fields[coalesce(list_position(Header, '{SOURCE_HEADERS[field.name]}'), "
    f"list_position(Header, '{field.name}'))], '') AS {field.dataType.simpleString()}) AS {field.name}"
    for field in MATCH_SCHEMA
)

ACCEPTED_LINES = f"""(
    SELECT FileID, LineNumber, FileName, {_TYPED_COLUMNS}, Header, Fields
    FROM {VALIDATED_LINES}
    WHERE Reason IS NULL AND FileID IN (SELECT max(FileID) FROM source_files GROUP BY FileName)
)"""

LAKE_ROWS = f"(SELECT * EXCLUDE (Header, Fields) FROM {ACCEPTED_LINES})"
