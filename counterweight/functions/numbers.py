"""SQL expressions for doubles: missing values, decimal places and rounding."""

from collections.abc import Iterable

from counterweight.functions.sql import quote_identifiers

MAX_DECIMAL_PLACES = 14
# Values beyond this magnitude are scaled down so that sums of squares do not overflow, even for the largest doubles.
OVERFLOW_THRESHOLD = 1e100
OVERFLOW_SCALE = 2.0**600


def is_finite(x: str) -> str:
    """Check whether a value is finite: false for NaN and infinity, null for null input."""
    return f"(abs(CAST({x} AS DOUBLE)) < CAST('inf' AS DOUBLE))"


def all_finite(columns: Iterable[str]) -> str:
    """Check whether all the given columns are non-null and finite. Never evaluates to null."""
    # Zero times a value is zero unless the value is null, NaN or infinite.
    zeros = " + ".join(f"0D * {name}" for name in quote_identifiers(columns))
    return f"({zeros} <=> 0D)"


def finite_or_null(x: str) -> str:
    return f"IF({is_finite(x)}, CAST({x} AS DOUBLE), NULL)"


def nan_to_null(x: str) -> str:
    return f"nanvl({x}, NULL)"


def to_label(x: str) -> str:
    """Cast to an integer, truncating toward zero. Nulls and values outside the 32-bit range become 0."""
    return f"coalesce(try_cast({x} AS INT), 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def overflow_scale_for(magnitude: str) -> str:
    """Return the divisor that lets values up to ``magnitude`` be squared without overflow."""
    return f"IF({magnitude} < {OVERFLOW_THRESHOLD}, 1D, {OVERFLOW_SCALE})"


def overflow_safe_agg(aggregate: str, x: str) -> str:
    """Compute a mean or standard deviation of finite values, rescaling to avoid overflow."""
    return f"IF(max(abs({x})) < {OVERFLOW_THRESHOLD}, {aggregate}({x}), {aggregate}({x} * {1 / OVERFLOW_SCALE}) * {OVERFLOW_SCALE})"


def decimal_places(x: str) -> str:
    """Count the decimal places in a finite double's shortest representation, capped at ``MAX_DECIMAL_PLACES + 1``.

    The floating-point check is exact up to 15 significant digits; only longer numbers need decimal arithmetic.
    """
    cases = " ".join(
        f"WHEN {x} = IF(abs({x}) < 1e{15 - places}, rint({x} * 1e{places}) / 1e{places}, bround({x}, {places})) "
        f"THEN {places}"
        for places in range(MAX_DECIMAL_PLACES + 1)
    )
    return f"CASE WHEN {x} IS NULL THEN NULL {cases} ELSE {MAX_DECIMAL_PLACES + 1} END"


def round_half_even(x: str, places: int) -> str:
    """Round a double's shortest decimal form half to even. Only near-ties and large values use decimal arithmetic."""
    scaled = f"({x} * 1e{places})"
    use_fast_path = f"abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499D"
    return (
        f"IF({use_fast_path}, rint({scaled}) / 1e{places} + 0D, bround({x}, {places}))"
    )


def round_to_bits(x: str, bits: int) -> str:
    """Round a finite double to ``bits`` significant binary digits (Veltkamp's splitting).

    The result is non-decreasing in ``x``, so it can be used as an ordered bucket key without scanning for the range.
    """
    clamped = f"least(greatest({x}, -1e290), 1e290)"
    scaled = f"({clamped} * {2 ** (53 - bits) + 1}D)"
    return f"({scaled} - ({scaled} - {clamped}))"


def format_fraction(numerator: str, denominator: str, places: int = 4) -> str:
    """Format a ratio of integers as a locale-independent fixed-point string, with exact half-even rounding.

    A zero denominator gives null.
    """
    scale = 10**places
    dividend, divisor = (
        f"CAST({operand} AS DECIMAL(30, 0))" for operand in (numerator, denominator)
    )
    fraction = f"struct({dividend} * {scale} AS top, {divisor} AS bottom)"
    quotient = "(f.top DIV f.bottom)"
    rounded = f"IF(f.bottom = 0, NULL, {quotient} + IF(2 * (f.top % f.bottom) + {quotient} % 2 > f.bottom, 1, 0))"
    formatted = f"concat(units DIV {scale}, '.', lpad(units % {scale}, {places}, '0'))"
    return f"transform(transform(array({fraction}), f -> {rounded}), units -> {formatted})[0]"
