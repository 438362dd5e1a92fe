"""Text expressions of the close: null tokens, suffix tests, keys and name checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(t: str) -> str:
    return "'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the null-like tokens exactly; no trimming.

    For a column name the test is one SQL expression, so building it for many columns
    costs one call each rather than one per token.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN CAST(NULL AS STRING) ELSE {name} END")
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def ends_with_literal(c: Column | str, suffix: str) -> Column:
    """Literal, case-sensitive suffix test; '_' is not a wildcard. Null for null."""
    return _col(c).endswith(F.lit(suffix))


def backfilled_partner(partner: Column | str, media_source: Column | str,
                       suffix: str = "_int") -> Column:
    """A null partner takes the media source when that names an integrated partner.

    Only a real null is filled: an empty-string partner is a partner.
    """
    partner, media_source = _col(partner), _col(media_source)
    return F.when(
        partner.isNull() & ends_with_literal(media_source, suffix), media_source
    ).otherwise(partner)


def dedup_key(user_id: Column | str, event_name: Column | str) -> Column:
    """User id immediately followed by event name; null when either is null."""
    return F.concat(_col(user_id), _col(event_name))


def normalized_name(c: Column | str) -> Column:
    """Name trimmed of Unicode white space at both ends and lower-cased."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def header_name(source_name: str) -> str:
    """Export header name with every space written as '_'."""
    return source_name.replace(" ", "_")
