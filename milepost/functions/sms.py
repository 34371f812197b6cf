"""SMS message formatting and phone number normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

COUNTRY_PREFIX = "+1"

# The message sent to drivers and the alert fields for its placeholders. Whitespace is significant.
ALERT_TEMPLATE = (
    "To %s %s, \n Your vehicle with licenseplate %s was clocked with speed above the "
    "permissible limit at %s,%s\n Clocked speed %s \n Geo location %s, %s \n Time %s."
)
ALERT_TEMPLATE_FIELDS = (
    "first_name",
    "last_name",
    "licenseplate",
    "city",
    "state",
    "speed",
    "longitude",
    "latitude",
    "iottimestamp",
)


def format_alert_message(template: str = ALERT_TEMPLATE) -> Column:
    """Format an alert's SMS text. Validate the alert first: null fields render as ``null``."""
    return format_string(template, *ALERT_TEMPLATE_FIELDS)


def sms_endpoint(phone: Column, prefix: str = COUNTRY_PREFIX) -> Column:
    """Prepend the country prefix to a phone number without normalizing it."""
    return concat(lit(prefix), phone)


def is_ten_digits(phone: Column) -> Column:
    """Return whether a phone number is exactly ten digits, so it can be dialled as is."""
    return phone.rlike(r"\A\d{10}\z")


def clean_endpoint(phone: Column) -> Column:
    """Normalize a North American phone number to E.164, or return null if it is invalid.

    Any extension, punctuation and dialling prefix are stripped before adding the country prefix.
    """
    digits = regexp_replace(phone, r"(?s)[xX].*|\D", "")
    national_number = regexp_extract(digits, r"\A(?:001|1)?([2-9]\d{9})\z", 1)
    return sms_endpoint(nullif(national_number, lit("")))
