"""Column expressions shared by the jobs.

Everything here builds JVM-side Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- bands


def band(value: ColumnOrName, rules: Sequence[tuple[str, float, str]], otherwise: str,
         null_label: str | None = None) -> Column:
    """Ordered thresholds to labels.

    ``rules`` is a list of ``(op, bound, label)`` with ``op`` one of
    ``<=``, ``<``, ``>=``, ``>``; the first rule that holds wins. A NULL value
    fails every comparison and so lands in ``otherwise`` unless ``null_label``
    is given.
    """
    v = _col(value)
    ops = {"<=": v.__le__, "<": v.__lt__, ">=": v.__ge__, ">": v.__gt__}
    expr = None
    if null_label is not None:
        expr = F.when(v.isNull(), F.lit(null_label))
    for op, bound, label in rules:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Order amount bands: up to 250,000 is Low, below 1,000,000 Middle, the rest
# (and a missing amount) High.
AMOUNT_BANDS = [("<=", 250000, "Low"), ("<", 1000000, "Middle")]
AMOUNT_BAND_OTHERWISE = "High"

# Arrival delay bands in minutes.
DELAY_BANDS = [("<=", 0, "On Time"), ("<=", 15, "Slight Delay"), ("<=", 60, "Moderate Delay")]
DELAY_BAND_OTHERWISE = "Severe Delay"


# ------------------------------------------------------------ calendar


def calendar_parts(ts: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Year, month, day, weekday name, quarter and a ``YYYY-Qn`` label."""
    t = _col(ts)
    return {
        f"{prefix}_year": F.year(t),
        f"{prefix}_month": F.month(t),
        f"{prefix}_day": F.dayofmonth(t),
        f"{prefix}_dayofweek": F.date_format(t, "EEE"),
        f"{prefix}_quarter": F.quarter(t),
        f"{prefix}_year_quarter": F.concat(F.year(t).cast("string"), F.lit("-Q"),
                                           F.quarter(t).cast("string")),
    }


def iso_weekday(ts: ColumnOrName) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7) + 1


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def date_bucket(ts: ColumnOrName, grain: str) -> Column:
    """First day of the calendar month or of the Monday-based week."""
    if grain == "month":
        return month_start(ts)
    if grain == "week":
        return F.to_date(F.date_trunc("week", _col(ts)))
    raise ValueError(f"unknown grain {grain!r}")


# ------------------------------------------------------------- parsing


def strict_int(value: ColumnOrName) -> Column:
    """Integer value of a text field, or NULL.

    Valid means: after trimming surrounding white space, an optional sign and
    decimal digits that fit an int. 'NA', '12.0' and NULL are not valid.
    """
    v = _col(value)
    trimmed = F.regexp_replace(v, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def email_domain(email: ColumnOrName) -> Column:
    """Text after the last ``@``; the whole value when there is none."""
    return F.substring_index(_col(email), "@", -1)


def epoch_to_text(seconds: ColumnOrName) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in the session time zone."""
    return F.from_unixtime(_col(seconds), "yyyy-MM-dd HH:mm:ss")


def first_integer(label: ColumnOrName) -> Column:
    """The first run of decimal digits as an int; 0 when there is none."""
    digits = F.regexp_extract(_col(label), r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def discounted_price(price: ColumnOrName, pct: ColumnOrName) -> Column:
    """Price after a percentage discount, rounded half-even to a whole
    number (on the decimal value, so exact ties round as written), at
    least 1."""
    p = _col(price)
    raw = p.cast("decimal(38,10)") * (F.lit(100) - _col(pct)) / F.lit(100)
    return F.when(p.isNotNull(), F.greatest(F.bround(raw, 0).cast("double"), F.lit(1.0)))


def timestamp_from_hhmm(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName,
                        hhmm: ColumnOrName) -> Column:
    """Zone-free timestamp from a date and an unpadded HHMM clock number.

    Hour above 23, minute above 59, a negative clock or an invalid date give
    NULL instead of an error.
    """
    d = _col(hhmm)
    return F.when(
        (d >= 0) & (d < 2400) & (d % 100 < 60),
        F.try_make_timestamp_ntz(_col(year), _col(month), _col(day),
                                 (d / 100).cast("int"), d % 100, F.lit(0)),
    )


def divide_round(numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero on the decimal
    values, not on their binary approximations; NULL for a zero or NULL
    denominator. The result is a double."""
    n = _col(numerator).cast("decimal(38,10)")
    d = _col(denominator).cast("decimal(38,10)")
    return F.round(F.try_divide(n, d), digits).cast("double")


def round_half_up(value: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(_col(value).cast("decimal(38,10)"), digits).cast("double")


def scale_round(value: ColumnOrName, factor: str, digits: int = 2) -> Column:
    """``value * factor`` computed in decimal (``factor`` as text, such as
    '0.9') and rounded half away from zero; a double."""
    scale = len(factor.split(".")[1]) if "." in factor else 0
    prod = _col(value).cast("decimal(38,10)") * F.lit(factor).cast(f"decimal(10,{scale})")
    return F.round(prod, digits).cast("double")


def shortest_decimal(value: ColumnOrName) -> Column:
    """A double as its shortest round-trip decimal text (19.9, not 19.90)."""
    return _col(value).cast("string")


def strict_json(text: ColumnOrName) -> Column:
    """JSON text as a variant; NULL for anything else, also for valid JSON
    with other text behind it, which the parser itself accepts."""
    end = "<end of text>"
    # as the first of two elements, the text has to end where its value ends
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{end}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == end, F.try_variant_get(pair, "$[0]", "variant"))


# ------------------------------------------------------- personal data

# Email: a run of letters (of any script), digits and . _ % + - then @ and a
# domain of letters, digits, dots and hyphens that contains a dot.
EMAIL_PATTERN = r"[\p{L}\p{M}0-9._%+-]+@[\p{L}\p{M}0-9-]*\.[\p{L}\p{M}0-9.-]*"
# Phone-like: 7 or more digits, single spaces or hyphens allowed between them.
PHONE_PATTERN = r"[0-9](?:[ -]?[0-9]){6,}"
EMAIL_MARKER = "[EMAIL]"
PHONE_MARKER = "[PHONE]"


def mask_personal_data(text: ColumnOrName) -> tuple[Column, Column]:
    """(masked text, number of replacements): emails first, then phones."""
    t = _col(text)
    no_email = F.regexp_replace(t, EMAIL_PATTERN, EMAIL_MARKER)
    masked = F.regexp_replace(no_email, PHONE_PATTERN, PHONE_MARKER)
    count = (F.size(F.regexp_extract_all(t, F.lit(EMAIL_PATTERN), 0))
             + F.size(F.regexp_extract_all(no_email, F.lit(PHONE_PATTERN), 0)))
    return masked, F.when(t.isNotNull(), count.cast("int"))


def is_blank(text: ColumnOrName) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | ~t.rlike(r"\S")  # the search ends at the first other character
