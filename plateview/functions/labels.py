"""Display rules of the list, map and detail pages, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateview.functions.text import col_of

PLACEHOLDER = "This Data is Not Available yet"
NO_VIOLATIONS_NOTE = "No Violations Recorded"
MISSING_GRADE_LABEL = "N/A"

# Grades with a badge of their own; every other grade shows the pending badge.
BADGE_GRADES = ("A", "B", "C")
PENDING_BADGE = "pending"

# Marker colour per grade, and the grey used for every other grade.
GRADE_COLORS = {"A": "#003399", "B": "#4B8B3B", "C": "#B65C2B"}
OTHER_GRADE_COLOR = "#A0A0A0"


def grade_badge(grade: str | Column) -> Column:
    """'A', 'B' or 'C' for those grades, 'pending' for Z, N, P, anything else and null."""
    g = col_of(grade)
    return F.when(g.isin(*BADGE_GRADES), g).otherwise(F.lit(PENDING_BADGE))


def grade_color(grade: str | Column, colors=GRADE_COLORS, other=OTHER_GRADE_COLOR) -> Column:
    """Marker colour chosen by the upper-cased grade."""
    g = F.upper(col_of(grade))
    expr = None
    for k, v in colors.items():
        expr = F.when(g == k, v) if expr is None else expr.when(g == k, v)
    return expr.otherwise(F.lit(other))


def grade_label(grade: str | Column) -> Column:
    """The printed grade: the grade, or 'N/A' when it is missing."""
    return F.coalesce(col_of(grade), F.lit(MISSING_GRADE_LABEL))


def display_name(dba: str | Column) -> Column:
    """The name with every '**' removed, left to right without overlap."""
    return F.replace(col_of(dba), F.lit("**"), F.lit(""))


def subtitle(cuisine: str | Column = "cuisine", boro: str | Column = "boro") -> Column:
    """Cuisine and borough joined by ' | '; a null part drops with its separator."""
    return F.concat_ws(" | ", col_of(cuisine), col_of(boro))


def street_line(building: str | Column = "building", street: str | Column = "street") -> Column:
    """Building and street joined by a space; a null part drops with its separator."""
    return F.concat_ws(" ", col_of(building), col_of(street))


def full_address(building="building", street="street", boro="boro", zipcode="zipcode") -> Column:
    """'building street, boro zipcode', each null part written as '' and separators kept."""
    parts = [F.coalesce(col_of(c), F.lit("")) for c in (building, street, boro, zipcode)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(", "), parts[2], F.lit(" "), parts[3])


def is_critical(flag: str | Column) -> Column:
    """True only for exactly 'Critical'; never null."""
    return col_of(flag).eqNullSafe(F.lit("Critical"))


def or_placeholder(c: str | Column, placeholder: str = PLACEHOLDER) -> Column:
    """The value as text, or the placeholder when it is null (a score of 0 shows '0')."""
    return F.coalesce(col_of(c).cast("string"), F.lit(placeholder))


def violation_code_label(code: str | Column, placeholder: str = PLACEHOLDER) -> Column:
    """The violation code, or the placeholder when it is missing or contains 'NaN'."""
    c = col_of(code)
    return F.when(c.isNull() | c.contains("NaN"), F.lit(placeholder)).otherwise(c)


def violation_description_label(
    description: str | Column, action: str | Column, placeholder: str = PLACEHOLDER
) -> Column:
    """The description, or a no-violations note, or the placeholder."""
    d, a = col_of(description), col_of(action)
    fallback = F.when(a.contains("No violations"), F.lit(NO_VIOLATIONS_NOTE)).otherwise(
        F.lit(placeholder)
    )
    return F.when(d.isNull() | d.contains("NaN"), fallback).otherwise(d)
