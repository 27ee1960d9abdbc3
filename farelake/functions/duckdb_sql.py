"""DuckDB SQL fragments for reference queries that compute expected results without Spark."""

INTEGER_PATTERN = "-?[0-9]{1,18}"
NUMBER_PATTERN = r"-?([0-9]{1,18}(\.[0-9]+)?|\.[0-9]+)"
TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def to_exact_decimal(expression: str) -> str:
    """Return SQL that casts a double to a decimal via its shortest string representation."""
    return f"CAST(CAST({expression} AS VARCHAR) AS DECIMAL(38, 9))"


def payment_label(code: str) -> str:
    """Return SQL that maps a payment code to its label."""
    labels = "['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']"
    return f"CASE WHEN {code} BETWEEN 1 AND 6 THEN {labels}[{code}] ELSE 'EMPTY' END"


def zone_label(table_alias: str, separator: str = " | ") -> str:
    """Return SQL that concatenates the borough and zone name from the aliased lookup table."""
    return f"concat({table_alias}.borough, '{separator}', {table_alias}.zone)"


def parse_timestamp(expression: str) -> str:
    """Return SQL that strictly parses a string as a timestamp, yielding null if invalid."""
    return f"if(regexp_full_match({expression}, '{TIMESTAMP_PATTERN}'), TRY_CAST({expression} AS TIMESTAMP), NULL)"


def json_field(document: str, path: str, data_type: str) -> str:
    """Return SQL that extracts a JSON path as `data_type`, yielding null on a type mismatch."""
    type_expr = f"json_type({document}, '{path}')"
    text_expr = f"json_extract_string({document}, '{path}')"
    string_expr = f"CASE WHEN {type_expr} = 'VARCHAR' THEN {text_expr} END"
    number_expr = f"if({type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST({text_expr} AS DOUBLE), NULL)"
    return {
        "string": string_expr,
        "timestamp": f"timezone('UTC', {parse_timestamp(string_expr)})",
        "double": number_expr,
        "bigint": f"CASE WHEN {number_expr} % 1 = 0 THEN TRY_CAST({text_expr} AS BIGINT) END",
    }[data_type]
