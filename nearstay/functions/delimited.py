"""SQL expressions for parsing and formatting CSV with double-quoted fields."""

from collections.abc import Sequence

# Neither pattern backtracks, so matching time is linear in the line length.
_FIELD_AND_COMMA = r'\G([^,"]*+(?:"[^"]*+"[^,"]*+)*+),'
_QUOTES_ENCLOSE_FIELDS = r'^[^"]*+(?:(?<![^,])(?:"[^"]*+")++(?![^,])[^"]*+)*+\z'

# Field limit of Spark's CSV parser. A line with fewer bytes than this can't exceed it.
_MAX_PARSER_FIELDS = 20_480


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def quote_count(text: str) -> str:
    """Count the double quotes in the text."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"')))"""


def split_outside_quotes(text: str) -> str:
    """Split on commas outside double quotes. Return null if the quotes are unbalanced."""
    fields = f"regexp_extract_all(concat({text}, ','), r'{_FIELD_AND_COMMA}', 1)"
    return f"if({quote_count(text)} % 2 = 0, {fields}, null)"


def unquote(field: str) -> str:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"') AND endswith({field}, '"'), {unescaped}, {field})"""


def parse_csv(text: str, field_names: Sequence[str]) -> str:
    """Parse a line's leading fields into a struct of strings. Return null if the quotes are unbalanced.

    Empty and missing fields are null. Spark's parser is fast, but it handles mid-field quotes
    heuristically, fails on very wide lines, and treats U+FFFF as the end of a line. These rare
    cases use a regex-based fallback instead.
    """
    is_well_formed = f"""if(contains({text}, '"'), {text} RLIKE r'{_QUOTES_ENCLOSE_FIELDS}', {text} != '')"""
    is_safe = rf"octet_length({text}) < {_MAX_PARSER_FIELDS} AND NOT contains({text}, '\uffff')"
    schema = ", ".join(f"{name} string" for name in [*field_names, "misfit"])
    options = """map('escape', '"', 'charToEscapeQuoteEscaping', '"',
        'columnNameOfCorruptRecord', 'misfit')"""
    fields = f"transform({split_outside_quotes(text)}, piece -> nullif({unquote('piece')}, ''))"
    aliased_fields = ", ".join(
        f"get(pieces, {i}) AS {name}" for i, name in enumerate(field_names)
    )
    fallback = f"transform(array({fields}), pieces -> if(pieces IS NULL, null, struct({aliased_fields}, {text} AS misfit)))[0]"
    return f"if({is_safe} AND {is_well_formed}, from_csv({text}, '{schema}', {options}), {fallback})"


def field_count(record: str, field_names: Sequence[str]) -> str:
    """Count the fields in the source line of a `parse_csv` struct. Return null if the quotes are unbalanced."""
    split_count = f"array_size({split_outside_quotes(f'{record}.misfit')})"
    return f"if({record} IS NOT NULL AND {record}.misfit IS NULL, {len(field_names)}, {split_count})"


def format_delimited(columns: Sequence[str], separator: str = ",") -> str:
    """Format the columns as one delimited record, quoting where needed. Nulls become empty fields."""
    options = f"""map('sep', '{separator}', 'escape', '"',
        'ignoreLeadingWhiteSpace', 'false', 'ignoreTrailingWhiteSpace', 'false')"""
    return f"to_csv(struct({', '.join(columns)}), {options})"
