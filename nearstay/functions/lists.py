"""SQL expressions for parsing lists serialized in a single string field."""

from nearstay.functions.delimited import split_outside_quotes, unquote


def category_set(text: str) -> str:
    """The distinct non-empty pieces of `Pizza, Bars, Pizza`, in code point order."""
    return f"sort_array(array_remove(array_distinct(split({text}, ', ')), ''))"


def amenity_set(text: str) -> str:
    """Parse a list like `{Wifi,"Hot water"}` into distinct amenity names. Return null for any other format."""
    items = split_outside_quotes(f"substr({text}, 2, length({text}) - 2)")
    names = f"array_remove(transform({items}, piece -> {unquote('piece')}), '')"
    return f"if(startswith({text}, '{{') AND endswith({text}, '}}'), array_distinct({names}), null)"
