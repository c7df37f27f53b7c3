"""Column expressions shared by the models: keys, text tidying, money, time.

Every helper returns a built-in Spark ``Column`` so the whole model stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from kedai.functions.keys import NULL_SENTINEL, surrogate_key
from kedai.functions.scalars import (
    blank_to_null,
    int_div,
    is_blank,
    round_whole,
    trim_spaces,
    whole_days_between,
)

__all__ = [
    "NULL_SENTINEL",
    "surrogate_key",
    "blank_to_null",
    "int_div",
    "is_blank",
    "round_whole",
    "trim_spaces",
    "whole_days_between",
]
