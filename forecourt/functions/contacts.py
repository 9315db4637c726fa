"""Email and phone number normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, when

from forecourt.functions.columns import ColumnOrName
from forecourt.rules import PHONE_DIGITS

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
_NOT_DIGITS = r"\P{Nd}+"


def normalize_email(email: ColumnOrName) -> Column:
    """Lowercase an email and trim leading and trailing Unicode whitespace."""
    return btrim(lower(email), lit(_WHITE_SPACE))


def normalized_email_or_null(email: ColumnOrName) -> Column:
    """Return the normalised email, or null if it is empty."""
    return nullif(normalize_email(email), lit(""))


def extract_phone_digits(phone: ColumnOrName) -> Column:
    """Strip non-digits from a phone number, leaving all Unicode decimal digits unchanged."""
    return regexp_replace(phone, _NOT_DIGITS, "")


def normalize_phone(phone: ColumnOrName, length: int = PHONE_DIGITS) -> Column:
    """Return the phone's digits if there are exactly ``length`` (required for SMS), else null."""
    digits = extract_phone_digits(phone)
    return when(F.length(digits) == length, digits)
