"""Column-to-column cleaning expressions, built from Spark's built-in functions."""

from .dates import (complete_date, date_from_arrival, day_month, last_day_month_token, weekday_name,
                    with_date_from_arrival, written_weekday)
from .numbers import br_number, percent_to_int, whole_number
from .text import blank_to_null, collapse_space, fold, last_path_segment, normal_name, strip_accents, trim_space

__all__ = [
    "blank_to_null", "br_number", "collapse_space", "complete_date", "date_from_arrival",
    "day_month", "last_day_month_token", "fold", "last_path_segment", "normal_name", "percent_to_int",
    "strip_accents", "trim_space", "weekday_name", "whole_number", "written_weekday",
]
