"""WKT polygons as Spark column expressions.

A polygon column is parsed once into
``array<array<array<struct<lon:double, lat:double>>>>``: parts, then rings
(outer ring first, holes after), then points in text order.  Parsing uses only
built-in regex and higher-order functions, so it runs inside the JVM.

Validation avoids one big whole-text pattern (its backtracking recursion
overflows on rings with hundreds of points).  Instead the text is split into
tokens and checked piece by piece: the keyword, the nesting of parentheses,
the separators between rings, and every coordinate token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"

# One polygon inside the body: a parenthesised list of rings.
_PART_PATTERN = r"\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\)"
# One ring: the text between a pair of innermost parentheses.
_RING_PATTERN = r"\(([^()]*)\)"


def _keyword(wkt: Column) -> Column:
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def _body(wkt: Column) -> Column:
    return F.regexp_replace(wkt, r"^\s*[A-Za-z]+\s*", "")


def parse_tokens(wkt: Column) -> Column:
    """parts -> rings -> points -> coordinate tokens, all as text."""
    parts = F.regexp_extract_all(_body(wkt), F.lit(_PART_PATTERN), 0)
    return F.transform(
        parts,
        lambda part: F.transform(
            F.regexp_extract_all(part, F.lit(_RING_PATTERN), 1),
            lambda ring: F.transform(
                F.split(F.trim(ring), r"\s*,\s*"), lambda pair: F.split(F.trim(pair), r"\s+")
            ),
        ),
    )


def _skeleton_of(parts: Column, multi: Column) -> Column:
    def poly(p: Column) -> Column:
        return F.concat(F.lit("("), F.repeat(F.lit("()"), F.size(p)), F.lit(")"))

    return F.when(multi, F.concat(F.lit("("), F.array_join(F.transform(parts, poly), ""), F.lit(")"))).otherwise(
        poly(F.get(parts, 0))
    )


def is_wkt_polygon(wkt: Column, tokens: Column) -> Column:
    """True when the text is a POLYGON or MULTIPOLYGON made of numeric coordinate pairs."""
    keyword = _keyword(wkt)
    multi = keyword == "MULTIPOLYGON"
    points = F.flatten(F.flatten(tokens))
    pairs_ok = F.forall(
        points,
        lambda p: (F.size(p) == 2) & F.get(p, 0).rlike(NUMBER_PATTERN) & F.get(p, 1).rlike(NUMBER_PATTERN),
    )
    nesting_ok = F.regexp_replace(wkt, r"[^()]", "") == _skeleton_of(tokens, multi)
    separators_ok = F.regexp_replace(_body(wkt), r"\([^()]*\)", "").rlike(r"^[\s,()]*$")
    ok = (
        keyword.isin("POLYGON", "MULTIPOLYGON")
        & (F.size(tokens) >= 1)
        & (multi | (F.size(tokens) == 1))
        & pairs_ok
        & nesting_ok
        & separators_ok
    )
    return F.coalesce(ok, F.lit(False))


def parse_parts(wkt: Column, tokens: Column | None = None) -> Column:
    """Parse WKT into parts -> rings -> points; NULL when the text is not a valid polygon.

    Spacing after the keyword and around commas does not matter.  ``tokens`` is
    :func:`parse_tokens` of the text, if a column has it already.
    """
    tokens = parse_tokens(wkt) if tokens is None else tokens
    parsed = F.transform(
        tokens,
        lambda part: F.transform(
            part,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(
                    F.get(p, 0).try_cast("double").alias("lon"), F.get(p, 1).try_cast("double").alias("lat")
                ),
            ),
        ),
    )
    return F.when(is_wkt_polygon(wkt, tokens), parsed)


def parts_to_wkt(parts: Column) -> Column:
    """Write parsed parts back as WKT (MULTIPOLYGON when there is more than one part)."""

    def point_text(p: Column) -> Column:
        return F.concat_ws(" ", p["lon"].cast("string"), p["lat"].cast("string"))

    def ring_text(r: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(r, point_text), ", "), F.lit(")"))

    def poly_text(poly: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring_text), ", "), F.lit(")"))

    body = F.array_join(F.transform(parts, poly_text), ", ")
    return F.when(F.size(parts) == 1, F.concat(F.lit("POLYGON "), poly_text(parts[0]))).otherwise(
        F.concat(F.lit("MULTIPOLYGON ("), body, F.lit(")"))
    )
