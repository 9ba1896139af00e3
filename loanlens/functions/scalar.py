"""Scalar column expressions: packed dates, region codes, numeric text, seeded draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region names of the district table and their fixed numeric codes, in code order.
REGION_CODES: list[tuple[str, int]] = [
    ("Prague", 0),
    ("central Bohemia", 1),
    ("east Bohemia", 2),
    ("south Bohemia", 3),
    ("north Bohemia", 4),
    ("west Bohemia", 5),
    ("north Moravia", 6),
    ("south Moravia", 7),
]


def packed_date_year(col: Column | str) -> Column:
    """Two-digit year of a ``YYMMDD`` integer date: 930705 gives 93."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(10000))


def region_code(col: Column | str) -> Column:
    """Numeric code of a region name; an unknown non-NULL name fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[x for name, code in REGION_CODES for x in (F.lit(name), F.lit(code))])
    coded = F.try_element_at(mapping, c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(coded.isNull(), F.raise_error(F.concat(F.lit("unknown region: "), c)).cast("int"))
        .otherwise(coded)
    )


def numeric_token(col: Column | str, target: str = "double", token: str = "?") -> Column:
    """Number written as text: ``token`` becomes NULL, other text is a decimal number.

    Surrounding spaces are allowed. Text that is neither the token nor a number fails
    the job, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.trim(c).try_cast("decimal(38,10)")
    return (
        F.when(c.isNull() | (c == F.lit(token)), F.lit(None).cast(target))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("not a number: "), c)).cast(target))
        .otherwise(parsed.cast(target))
    )


def uniform_draw(seed: int, tag: str, key: Column | str) -> Column:
    """Seeded uniform draw in [0, 1) derived from ``md5('<seed>:<tag>:<key>')``.

    The draw depends only on the seed, the purpose tag and the key, so it is the same
    whatever the file order, partitioning or cluster size. The first 13 hex digits of
    the digest give a 52-bit integer that is scaled to [0, 1).
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), k.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return as_int.cast("double") / F.lit(float(2**52))


def uniform_draw_sql(seed: int, tag: str, key_sql: str) -> str:
    """The same draw as :func:`uniform_draw`, written for DuckDB."""
    return (
        f"(('0x' || substr(md5('{seed}:{tag}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
        f" / 4503599627370496.0)"
    )
