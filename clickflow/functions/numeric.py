"""Tests and casts for numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.timestamps import strip_ws

# Plain numeric text: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent. Rejects '', 'NaN',
# 'Infinity', 'inf', '1,299.00' and other text Spark's cast would accept.
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def is_numeric_text(text: Column, trim: bool = False) -> Column:
    """True when the text is plain numeric text (optionally after trimming white space)."""
    t = strip_ws(text) if trim else text
    return F.coalesce(t.rlike(NUMERIC_TEXT), F.lit(False))


def numeric_text_to(text: Column, type_name: str = "double", trim: bool = False) -> Column:
    """Cast plain numeric text to ``type_name``; NULL for anything else."""
    t = strip_ws(text) if trim else text
    return F.when(is_numeric_text(t), t.try_cast(type_name))
