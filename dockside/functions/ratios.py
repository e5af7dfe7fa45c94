"""SQL expressions for ratios and percentages. Division by zero returns null."""


def ratio(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as an unrounded double."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio of two integers, rounded half up to 2 decimal places.

    Uses decimal division because floating-point error can cause an exact half to round down.
    """
    return f"double(round(try_divide(CAST({numerator} AS decimal(20,0)), {denominator}), 2))"


def percentage(numerator: str, denominator: str) -> str:
    """Return one count as a percentage of another, rounded half up to 2 decimal places."""
    return rounded_ratio(f"100 * ({numerator})", denominator)
