"""DuckDB SQL fragments shared by the reference queries used in tests."""


def rounded_ratio(
    numerator: str, denominator: str, scale: int = 2, factor: int = 1
) -> str:
    """Build SQL for ``factor * numerator / denominator`` using integer arithmetic.

    The result is rounded half away from zero, or null for a zero denominator.
    """
    dividend = f"(CAST(CAST({numerator} AS DECIMAL(32,4)) * 10000 AS HUGEINT) * {factor * 10**scale})"
    divisor = (
        f"NULLIF(CAST(CAST({denominator} AS DECIMAL(32,4)) * 10000 AS HUGEINT), 0)"
    )
    quotient = f"CAST(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))) AS BIGINT)"
    return (
        f"CAST({quotient} * 0.{1:0{scale}} AS DECIMAL(18,{scale}))"
        if scale
        else quotient
    )


def percent(part: str, total: str, scale: int = 2) -> str:
    return rounded_ratio(part, total, scale, factor=100)


def mean(value: str, scale: int = 2) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})", scale)


def is_missing(text: str) -> str:
    return f"(coalesce(lower({text}), '') IN ('', 'null'))"


def truncate_to_month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def month_ends(year: int) -> str:
    return f"(SELECT last_day(make_date({year}, m, 1)) AS month_end FROM range(1, 13) AS t(m))"


def quantile(value: str, probability: float) -> str:
    """Build a quantile aggregate expression. The input rows must have a ``percent_rank`` column."""
    return f"coalesce(min({value}) FILTER (percent_rank > {probability}), max({value}))"
