"""Column expressions and statistics helpers shared by the operators."""

from basketlens.functions.numeric import flag, plain_number, round_half_even, safe_ratio
from basketlens.functions.stats import exact_median, exact_quantiles, t_two_sided_pvalue
from basketlens.functions.text import clean_label, strip_all, title_case

__all__ = [
    "flag", "plain_number", "round_half_even", "safe_ratio", "exact_median", "exact_quantiles",
    "t_two_sided_pvalue", "clean_label", "strip_all", "title_case",
]
