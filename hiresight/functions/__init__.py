"""Column helpers shared by the analyses."""

from hiresight.functions.numeric import exact_pct, exact_ratio, rounded_mean, whole_mean
from hiresight.functions.dates import month_of, date_of

__all__ = ["exact_pct", "exact_ratio", "rounded_mean", "whole_mean", "month_of", "date_of"]
