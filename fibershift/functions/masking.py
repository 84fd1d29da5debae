"""Mask credentials in JSON strings before they are logged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_count, regexp_replace, when

MASK = '"***"'
# A value is treated as a secret if its key contains one of these words (case-insensitive).
SECRET_WORDS = ("password", "community")

SECRET_WORD_PATTERN = f"(?i:{'|'.join(SECRET_WORDS)})"
STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
SECRET_KEY_PATTERN = rf"{SECRET_WORD_PATTERN}{STRING_TAIL_PATTERN}\s*:\s*"
SECRET_SCALAR_PATTERN = (
    rf'({SECRET_KEY_PATTERN})(?:"{STRING_TAIL_PATTERN}|true|false|[-0-9][-+.0-9eE]*)'
)
SECRET_CONTAINER_PATTERN = rf"{SECRET_KEY_PATTERN}[\[{{]"
ESCAPED_KEY_PATTERN = r'\\u(?:[^"\\]++|\\[^u])*+"\s*:'
# Matches a key with its colon, a string, a bracket or comma, or an unquoted literal.
JSON_TOKEN_PATTERN = rf'"{STRING_TAIL_PATTERN}(?:\s*:)?|[\[\]{{}},]|[^\s"\[\]{{}},]+'


def _contains_secret_word(column: str) -> Column:
    """Check for secret words by substring search, so that most rows skip the much slower regexes."""
    return expr(
        " OR ".join(f"contains(lower({column}), '{word}')" for word in SECRET_WORDS)
    )


def _mask_by_token(column: str) -> Column:
    """Mask secrets token by token. ``depth`` tracks nesting inside a secret value, whose tokens are dropped."""
    depth_delta = "int(token IN ('{', '[')) - int(token IN ('}', ']'))"
    is_secret_key = f"endswith(token, ':') AND string(parse_json(btrim(token, ':'))) RLIKE '{SECRET_WORD_PATTERN}'"
    state = "named_struct('text', {}, 'secrets', {}, 'is_next', {}, 'depth', {})".format
    return expr(f"""
        aggregate(regexp_extract_all({column}, r'{JSON_TOKEN_PATTERN}', 0), {state("''", 0, "false", 0)}, (s, token) -> CASE
            WHEN s.depth > 0 THEN {state("s.text", "s.secrets", "false", f"s.depth + {depth_delta}")}
            WHEN s.is_next AND token <> 'null' THEN {state(f"s.text || '{MASK}'", "s.secrets + 1", "false", depth_delta)}
            ELSE {state("s.text || token", "s.secrets", is_secret_key, 0)}
        END)
        """)


def _needs_token_masking(column: str) -> Column:
    text = col(column)
    return (_contains_secret_word(column) & text.rlike(SECRET_CONTAINER_PATTERN)) | (
        text.contains(r"\u") & text.rlike(ESCAPED_KEY_PATTERN)
    )


def mask_plain_secrets(column: str) -> Column:
    """Mask string, number and boolean secrets under unescaped keys, which covers the documents we generate."""
    masked = regexp_replace(column, SECRET_SCALAR_PATTERN, f"$1{MASK}")
    return when(_contains_secret_word(column), masked).otherwise(col(column))


def mask_secrets(column: str) -> Column:
    """Mask every secret, at any depth, in any valid JSON string. A secret array or object is masked as a whole."""
    return when(_needs_token_masking(column), _mask_by_token(column)["text"]).otherwise(
        mask_plain_secrets(column)
    )


def count_secrets(column: str) -> Column:
    """Count the values that ``mask_secrets`` replaces."""
    has_secret_word = _contains_secret_word(column)
    secret_count = when(_needs_token_masking(column), _mask_by_token(column)["secrets"])
    return secret_count.when(
        has_secret_word, regexp_count(column, lit(SECRET_SCALAR_PATTERN))
    ).when(~has_secret_word, 0)
