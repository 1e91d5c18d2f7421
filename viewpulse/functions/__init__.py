"""Column expressions shared by the operators."""

from viewpulse.functions.fields import (
    day_hour,
    is_word,
    java_split,
    parse_int32,
    register_functions,
    require,
)

__all__ = ["day_hour", "is_word", "java_split", "parse_int32", "register_functions", "require"]
