"""Parse the fields of a text dump's ``COPY`` block into typed values.

These functions build SQL strings: a wide table needs hundreds of small expressions, and parsing them as SQL is much
faster than building them one at a time through the Column API.

Escapes are decoded once, left to right, in two steps. ``partial_unescape_sql`` decodes those that are safe to handle
before a line is split on tabs. It inserts a dot after each escaped backslash, so that the second backslash can't form
an escape with the next letter. ``parse_field_sql`` decodes the rest. This keeps Spark's generated code for a wide
table small enough for the JVM to compile.
"""

from pyspark.sql.types import DataType, DoubleType, StringType, StructType

NULL_MARKER = r"\N"

# Maps the dump format's escape letters to the characters they represent. Tabs are handled separately.
ESCAPES = {"n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}

# Required format for each type. Spark's casts alone would also accept padding, signs and partial dates.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Stricter patterns that always cast successfully: numbers too short to overflow, and days that exist in every year.
SAFE_TYPE_PATTERNS = {
    "string": r"[^\t]*",
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]{1,2})?",
    "date": r"[1-9][0-9]{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])",
}


def partial_unescape_sql(raw_expr: str) -> str:
    """Build SQL that decodes all escapes except tabs and backslashes in the line or field given by ``raw_expr``."""
    unescaped = rf"replace({raw_expr}, r'\\', r'\\.')"
    for letter, character in ESCAPES.items():
        unescaped = f"replace({unescaped}, r'\\{letter}', chr({ord(character)}))"
    return rf"if(contains({raw_expr}, r'\') AND contains(replace({raw_expr}, r'{NULL_MARKER}'), r'\'), {unescaped}, {raw_expr})"


def parse_field_sql(field: str, data_type: DataType) -> str:
    """Build SQL that parses a partially unescaped field as ``data_type``. The null marker becomes null."""
    if isinstance(data_type, StringType):
        decoded = rf"replace(replace({field}, r'\t', chr(9)), r'\\.', r'\')"
        return rf"CASE WHEN NOT contains({field}, r'\') THEN {field} WHEN {field} != r'{NULL_MARKER}' THEN {decoded} END"
    type_name = data_type.simpleString()
    if type_name not in TYPE_PATTERNS:
        raise TypeError(f"Dumps can't hold columns of type {type_name}.")
    return rf"CASE WHEN {field} RLIKE r'^{TYPE_PATTERNS[type_name]}\z' THEN try_cast({field} AS {type_name}) END"


def is_malformed_sql(field: str, value: str, data_type: DataType) -> str:
    """Build SQL that checks whether a numeric or date field failed to parse, given its parsed ``value``."""
    parse_failed = f"{value} IS NULL AND {field} != r'{NULL_MARKER}'"
    return (
        f"{parse_failed} OR abs({value}) = double('inf')"
        if isinstance(data_type, DoubleType)
        else parse_failed
    )


def safe_record_pattern(schema: StructType) -> str:
    """Build a regular expression that matches nearly all valid records and no other lines."""
    field_patterns = [
        rf"(?:{SAFE_TYPE_PATTERNS[column.dataType.simpleString()]}|\\N)"
        for column in schema
    ]
    return "^" + r"\t".join(field_patterns) + r"\z"
