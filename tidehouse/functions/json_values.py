"""Strict, typed access to the top-level members of JSON text.

``from_json`` and ``get_json_object`` cannot distinguish ``3`` from ``"3"`` and ignore trailing content
after the first value. Log validation needs both checks, so members are returned as *tokens*, strings
whose first character identifies the JSON type:

* a string is a double quote followed by its unescaped content;
* a number, ``true``, ``false`` or ``null`` is its literal as written;
* an object or array is its opening bracket, and a missing member is an empty string.

Most log records are compact objects whose requested members are scalars without escapes. These contain
their tokens verbatim, so a regex fast path extracts them. Any other text falls back to ``from_json``,
after each value has been wrapped in an object holding its token. Neither path limits the length of a
string, name or number, or the nesting depth.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    nvl,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

# The four whitespace characters allowed by JSON.
WHITE_SPACE = " \t\r\n"

# JSON token patterns. A plain string has no escapes and is matched without its closing quote.
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_PLAIN_STRING = f'"{_UNESCAPED}'
_STRING_CONTENT = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_LITERAL = f"{_NUMBER}|true|false|null"
# The fast path can skip unrequested members as deep as an array of flat objects, such as order lines.
_SKIPPED_DEPTH = 2

# A control character, so it cannot occur in a plain string.
_SEPARATOR = "\x1f"

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_STRING = f'"{_STRING_CONTENT}"'
_BEFORE_COLON = f"(?=[{WHITE_SPACE}]*+:)"
# Each pattern below is anchored to the end of its previous match, so it never starts inside a string.
# The parser's name length limit is not configurable, so names too long to be requested are blanked.
_LONG_NAME = rf'(?="(?:[^"\\]|\\.){{40000}}+){_STRING}{_BEFORE_COLON}'
_LONG_NAME_REPLACEMENT = (
    rf'\G((?:[^"]++|(?!{_LONG_NAME}){_STRING})*+){_STRING}',
    '$1""',
)
_SCALAR_PREFIX = rf"(?:[\[\]{{}},:\s]++|{_STRING}{_BEFORE_COLON})*+"
# Strings and names get a leading quote, scalars become {"token": ...} and arrays {"items": ...}.
_VALUE_WRAP_REPLACEMENTS = (
    (rf'\G([^"]*+)"({_STRING_CONTENT})"', r'$1"\\"$2"'),
    (
        rf'\G({_SCALAR_PREFIX})(?:"({_STRING_CONTENT})"|({_LITERAL}))',
        '$1{"token":"$2$3"}',
    ),
    (rf'\G((?:[^"\[]++|{_STRING})*+)\[', '$1{"items":['),
    (rf'\G((?:[^"\]]++|{_STRING})*+)\]', "$1]}"),
)


@dataclass(frozen=True)
class JsonText:
    """A JSON text column and the top-level members to extract from it, matched case-sensitively."""

    column: str
    members: Sequence[str] = ()

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the ``_tokens`` column that the other methods read. Duplicate members keep their last value."""
        text = col(self.column)
        fallback = self._from_root(
            _node_schema(self.members), lambda root: _member_tokens(root, self.members)
        )

        def to_tokens(extracted: Column) -> Column:
            return when(extracted != text, split(extracted, _SEPARATOR)).otherwise(
                fallback
            )

        # A generator evaluates the column once; Spark would inline a plain alias into every downstream filter.
        fast_path = F.array(regexp_replace(text, *self._compact_object()))
        return df.withColumn("_tokens", explode(transform(fast_path, to_tokens)))

    def is_valid(self) -> Column:
        """Return whether the text is exactly one strict JSON value, allowing surrounding whitespace."""
        return col("_tokens").isNotNull()

    def token(self, member: str) -> Column:
        """Return a member's token, or null if the JSON is invalid."""
        return get("_tokens", self.members.index(member))

    def string(self, member: str) -> Column:
        """Return a member's value if it is a string, otherwise null."""
        token = self.token(member)
        return when(token.startswith('"'), substr(token, lit(2)))

    def integer(self, member: str) -> Column:
        """Return a member as a bigint, or null unless it is an unquoted int64 with no fraction or exponent."""
        return parse_integer_token(self.token(member))

    def root_kind(self) -> Column:
        """Return the root value's JSON type: object, array, string, number, boolean, null or invalid."""
        text = col(self.column)
        first_char = ltrim(text, lit(WHITE_SPACE)).substr(1, 1)
        return (
            when(~self.is_valid(), "invalid")
            .when(text.startswith("{") | (first_char == "{"), "object")
            .when(first_char == "[", "array")
            .when(first_char == '"', "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "n", "null")
            .otherwise("number")
        )

    def root_text(self, kind: Column) -> Column:
        """Return the root as text: a string's content, another scalar's literal, or '' for an object or array."""
        text = col(self.column)
        return (
            when(kind.isin("object", "array"), "")
            .when(
                kind == "string",
                self._from_root(
                    _node_schema(), lambda root: substr(root["token"], lit(2))
                ),
            )
            .when(kind != "invalid", trim(text, lit(WHITE_SPACE)))
        )

    def element_tokens(self, member: str, inner_members: Sequence[str]) -> Column:
        """Return the ``inner_members`` tokens for each element of ``member``, or null if it is not an array."""
        schema = StructType().add(
            f'"{member}',
            StructType().add("items", ArrayType(_node_schema(inner_members))),
        )

        def extract_tokens(root: Column) -> Column:
            return transform(
                root[f'"{member}']["items"],
                lambda element: _member_tokens(element, inner_members),
            )

        return self._from_root(schema, extract_tokens)

    def _compact_object(self) -> tuple[str, str]:
        """Build the fast-path regex for compact objects and the replacement that emits their delimited tokens."""
        token = rf'({_PLAIN_STRING}(?=")|(?:{_LITERAL})(?!"))"?+'
        # A name that requires JSON escaping can never match on the fast path.
        names = [
            re.escape(name) if re.fullmatch(_UNESCAPED, name) else "(?!)"
            for name in self.members
        ]
        skipped_name = "".join(f'(?!"{name}")' for name in names) + f'{_PLAIN_STRING}"'
        members = [
            *(f'"{name}": ?{token}' for name in names),
            f"{skipped_name}: ?{_value_pattern(_SKIPPED_DEPTH)}",
        ]
        pattern = rf'\A\{{(?:(?:{"|".join(members)})(?:, ?(?=")|\}}\z))++\z'
        return pattern, _SEPARATOR.join(f"${group + 1}" for group in range(len(names)))

    def _from_root(
        self, schema: StructType, extract: Callable[[Column], Column]
    ) -> Column:
        """Parse the wrapped root value and apply ``extract`` to it. Return null if the JSON is invalid."""
        original = wrapped = regexp_replace(self.column, *_LONG_NAME_REPLACEMENT)
        for pattern, replacement in _VALUE_WRAP_REPLACEMENTS:
            wrapped = regexp_replace(wrapped, pattern, replacement)
        # Only a single value is valid both in an array and after a key, so only then is the checksum parsed.
        checksum = xxhash64(self.column).cast("string")
        parts = (
            lit('{"original":['),
            original,
            lit('],"root":'),
            wrapped,
            lit(',"end":'),
            checksum,
            lit("}"),
        )
        envelope_schema = StructType().add("root", schema).add("end", "string")
        parsed = from_json(concat(*parts), envelope_schema, _JSON_PARSER_OPTIONS)
        return transform(
            F.array(parsed), lambda x: when(x["end"] == checksum, extract(x["root"]))
        )[0]


def parse_integer_token(token: Column) -> Column:
    """Return a token as a bigint, or null unless it is an unquoted int64 with no fraction or exponent."""
    return when(token != "", token.try_cast("bigint"))


def _node_schema(members: Sequence[str] = ()) -> StructType:
    """Build the schema of a wrapped value, including its requested members."""
    schema = (
        StructType()
        .add("token", "string")
        .add("items", ArrayType(StructType().add("token", "string")))
    )
    for member in members:
        schema.add(f'"{member}', _node_schema())
    return schema


def _member_tokens(node: Column, members: Sequence[str]) -> Column:
    # Rename members by position, because names that differ only in case are ambiguous to Spark.
    by_position = node.cast(
        _node_schema([str(position) for position in range(len(members))])
    )
    values = (by_position[f'"{position}'] for position in range(len(members)))
    tokens = (
        when(value.isNull(), "")
        .when(value["items"].isNotNull(), "[")
        .otherwise(nvl(value["token"], lit("{")))
        for value in values
    )
    return F.array(*tokens)


def _value_pattern(depth: int) -> str:
    """Build a regex for compact JSON values nested at most ``depth`` levels deep."""
    scalar = f'"{_STRING_CONTENT}"|{_LITERAL}'
    if not depth:
        return f"(?:{scalar})"
    inner = _value_pattern(depth - 1)
    array = rf"\[(?:{inner}(?:, ?+(?!\])|(?=\])))*+\]"
    obj = rf'\{{(?:{_PLAIN_STRING}": ?{inner}(?:, ?(?=")|(?=\}})))*+\}}'
    return f"(?:{scalar}|{array}|{obj})"
