"""Parsing expressions for request paths, user agents and raw log lines.

Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
DOUBLE_QUOTED = rf'"(?:[^"\\\x00-\x1f]++|{_ESCAPE})*+"'
_SINGLE_QUOTED = rf"'(?:[^'\\\x00-\x1f]++|{_ESCAPE})*+'"
_QUOTED = f"(?:{DOUBLE_QUOTED}|{_SINGLE_QUOTED})"

# From the end of the previous match: keys and punctuation, then one string value or digit run.
_NEXT_VALUE_PATTERN = (
    rf"""\G((?:[^"'1-9]++|{_QUOTED}\s*+:)*+)(?:(?=(["'])){_QUOTED}|([1-9])[0-9]*+)"""
)

# Most paths are already normalised, and a single match is much cheaper than rewriting them.
_NORMALISED_PATH_PATTERN = r"^(?:/[a-z][^/?A-Z]*+)++\z"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, since case mapping for other letters is locale-dependent."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def route_template(endpoint: Column) -> Column:
    """Lowercase a path, strip its query string and trailing slashes, and mask numeric ids."""
    path = ascii_lower(F.substring_index(endpoint, "?", 1))
    trimmed = F.regexp_replace(path, r"(?<=[^/]|^/)/++\z", "")
    template = F.regexp_replace(trimmed, r"(?<![^/])[0-9]++(?![^/])", "{id}")
    return F.when(endpoint.rlike(_NORMALISED_PATH_PATTERN), endpoint).otherwise(
        template
    )


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Parse "Name/version (details)" into ``family`` and ``version``; both null without a name."""
    product = F.substring_index(F.ltrim(user_agent), " ", 1)
    name = F.substring_index(product, "/", 1)
    version = F.nullif(F.substr(product, F.length(name) + 2), F.lit(""))
    has_name = ~name.isin("", "-")
    return {
        "family": F.when(has_name, ascii_lower(name)),
        "version": F.when(has_name, version),
    }


def json_skeleton(text: Column) -> Column:
    """Reduce a JSON line to a skeleton by emptying string values and truncating numbers.

    Keys, types and well-formedness are preserved, and many lines share the same skeleton.
    """
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, "$1$2$2$3")


def json_members(text: Column) -> Column:
    """Parse top-level JSON fields into a string map; null unless the line starts with an object."""
    return F.from_json(text, "map<string, string>")


def skeleton_member_type(value: Column) -> Column:
    """Infer the JSON type of a skeleton field, distinguishing integers from floats."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d++\z"), "integer")
        .otherwise("float")
    )
