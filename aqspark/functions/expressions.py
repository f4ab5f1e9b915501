"""Scalar column expressions used by the staging, star and mart operators.

All of them are compositions of built-in functions.  None needs a Python
UDF, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqspark import catalog

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text codes

#: Leading or trailing characters with the Unicode White_Space property.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

#: The characters of the Unicode White_Space property.
WHITE_SPACE = (
    "\t", "\n", "\u000b", "\f", "\r", " ", "\u0085", "\u00a0", "\u1680",
    "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006",
    "\u2007", "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f",
    "\u205f", "\u3000",
)


def normalize_code(c: ColumnOrName) -> Column:
    """Strip Unicode white space from both ends, then lower-case.

    ``trim`` only removes ASCII spaces, so a regular expression on the
    White_Space property does the stripping.  It only runs when the first
    or last character is white space (a set lookup), which most codes are
    not.  NULL stays NULL.
    """
    text = _col(c)
    padded = F.substring(text, 1, 1).isin(*WHITE_SPACE) | F.substring(text, -1, 1).isin(*WHITE_SPACE)
    return F.lower(F.when(padded, F.regexp_replace(text, _EDGE_SPACE, "")).otherwise(text))


# ------------------------------------------------------------------- clocks

def _utc_units(ts: ColumnOrName, micros: int) -> Column:
    """Whole units of ``micros`` microseconds since 1970 in UTC.

    Arithmetic on the instant gives the same fields in every session, also
    in hours that summer time skips or repeats.
    """
    return F.floor(F.unix_micros(_col(ts)) / F.lit(micros)).cast("bigint")


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(_utc_units(ts, 86_400_000_000).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    """UTC hour (0-23) of an instant, as bigint."""
    return F.pmod(_utc_units(ts, 3_600_000_000), F.lit(24)).cast("bigint")


def date_and_hour(ts: ColumnOrName) -> tuple[Column, Column]:
    return utc_date(ts), utc_hour(ts)


_INSTANT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"


def parse_instant(text: ColumnOrName) -> Column:
    """ISO-8601 text with a date, a time and ``Z`` or an offset to an instant;
    NULL for anything else."""
    c = _col(text)
    return F.when(c.rlike(_INSTANT), c.try_cast("timestamp"))


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """``later - earlier`` in hours, as a double (microsecond exact)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def timestamp_key_text(ts: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]+00`` in UTC: the instant as it enters
    the reading key.  The fraction appears only for non-zero microseconds."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    second = F.pmod(_utc_units(ts, 1_000_000), F.lit(86_400))
    clock = F.concat_ws(":", *(F.lpad(x.cast("string"), 2, "0") for x in (
        F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock, fraction, F.lit("+00"))


def measurement_id(sensor_id: ColumnOrName, measured_at: ColumnOrName,
                   parameter: ColumnOrName) -> Column:
    """Hex MD5 of ``sensor_id|measured_at|parameter`` (parameter already
    normalised).  A NULL timestamp becomes empty text; a NULL sensor or
    parameter makes the id NULL."""
    ts_text = F.coalesce(timestamp_key_text(measured_at), F.lit(""))
    return F.md5(F.concat(_col(sensor_id).cast("string"), F.lit("|"), ts_text,
                          F.lit("|"), _col(parameter)))


# ----------------------------------------------------------------- numbers

def round_half_up(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero, judged on the value to 8 places.

    Doubles cannot hold most decimal halves exactly, so the value is first
    taken to 8 decimal places (a decimal cast rounds half up) and only then
    rounded to ``places``.  The result is a double again.
    """
    as_decimal = _col(c).try_cast("decimal(38,8)")
    return F.round(as_decimal, places).cast("double")


def _plain_decimal(c: Column) -> Column:
    # Through decimal(38,18): the shortest decimal form of the double with no
    # exponent; then drop trailing zeros and a bare point.
    text = c.try_cast("decimal(38,18)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def coordinates_label(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """``"<lat>, <lon>"`` in plain decimals; NULL if either part is NULL."""
    return F.concat(_plain_decimal(_col(lat)), F.lit(", "), _plain_decimal(_col(lon)))


def great_circle_m(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                   lon2: ColumnOrName, radius_m: float = catalog.EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


# ------------------------------------------------------- catalogue lookups

def _lookup(c: Column, mapping: dict, default: Column) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr.otherwise(default)


def display_name(parameter: ColumnOrName) -> Column:
    """Display name of a normalised parameter; unknown codes show as is."""
    p = _col(parameter)
    return _lookup(p, catalog.DISPLAY_NAMES, p)


def category(parameter: ColumnOrName) -> Column:
    """Category of a normalised parameter; unknown codes are ``Other``."""
    return _lookup(_col(parameter), catalog.CATEGORIES, F.lit(catalog.OTHER_CATEGORY))


def who_threshold(parameter: ColumnOrName) -> Column:
    """WHO limit (double) of a normalised parameter, else NULL."""
    return _lookup(_col(parameter), catalog.WHO_THRESHOLDS, F.lit(None).cast("double"))


def is_pollutant(parameter: ColumnOrName) -> Column:
    """False only for the meteorological parameters; NULL counts as true."""
    return F.coalesce(~_col(parameter).isin(*catalog.NON_POLLUTANTS), F.lit(True))


def exceeds_threshold(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """Strictly above the limit; false, never NULL, without a limit."""
    return F.coalesce(_col(value) > _col(limit), F.lit(False))


def exceedance_ratio(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """value / limit to 2 places; NULL unless the limit is positive."""
    lim = _col(limit)
    return F.when(lim > 0, round_half_up(_col(value) / lim, 2))


def risk_score(mean: ColumnOrName, parameter: ColumnOrName | None = None) -> Column:
    """PM2.5 risk band 1-6 of a daily mean (bigint); NULL for other
    parameters when ``parameter`` is given."""
    m = _col(mean)
    expr = None
    for bound, score, _ in catalog.RISK_BANDS:
        expr = F.when(m <= bound, F.lit(score)) if expr is None else expr.when(m <= bound, F.lit(score))
    expr = expr.when(m.isNotNull(), F.lit(catalog.TOP_RISK[0])).cast("bigint")
    if parameter is not None:
        expr = F.when(_col(parameter) == catalog.PM25, expr)
    return expr


def risk_label(mean: ColumnOrName, parameter: ColumnOrName | None = None) -> Column:
    """Label of the band that ``risk_score`` gives."""
    m = _col(mean)
    expr = None
    for bound, _, label in catalog.RISK_BANDS:
        expr = F.when(m <= bound, F.lit(label)) if expr is None else expr.when(m <= bound, F.lit(label))
    expr = expr.when(m.isNotNull(), F.lit(catalog.TOP_RISK[1]))
    if parameter is not None:
        expr = F.when(_col(parameter) == catalog.PM25, expr)
    return expr


def risk_label_for_score(score: ColumnOrName) -> Column:
    """Label that belongs to a risk score 1-6."""
    labels = {s: label for _, s, label in catalog.RISK_BANDS}
    labels[catalog.TOP_RISK[0]] = catalog.TOP_RISK[1]
    return _lookup(_col(score), labels, F.lit(None).cast("string"))
