"""Exact half-away-from-zero rounding of ratios, as DuckDB SQL text for the reference SQL of the reports.

DuckDB divides decimals in double precision, so a tie such as 301.90 / 4 = 75.475 would
round down there.  These expressions round the exact rational value with integer
arithmetic instead.
"""


def pct_sql(num: str, den: str, scale: int = 2) -> str:
    """100·num/den rounded to ``scale`` decimals, NULL when den is 0 (den ≥ 0, integers)."""
    m = 10 ** scale
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {100 * m} "
            f"+ ({den})) // (2 * CAST({den} AS HUGEINT))) / {float(m)} END)")


def ratio_sql(num: str, den: str, scale: int) -> str:
    """num/den rounded to ``scale`` decimals, NULL when den is 0 (den ≥ 0, integers)."""
    m = 10 ** scale
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {m} "
            f"+ ({den})) // (2 * CAST({den} AS HUGEINT))) / {float(m)} END)")


def money_mean_sql(total: str, count: str) -> str:
    """Money total / count rounded to cents, as DOUBLE; NULL when count is 0 or total NULL."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({count}) <> 0 THEN sign({cents}) * ((2 * abs({cents}) + ({count})) "
            f"// (2 * CAST({count} AS HUGEINT))) / 100.0 END)")
