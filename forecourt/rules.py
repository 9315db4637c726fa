"""Business constants. Functions that depend on a time or period take it as a parameter."""

from datetime import datetime

# Reference time for recency and inactivity.
AS_OF = datetime(2024, 6, 1)

# Time windows, in 24-hour days: recent activity, inactivity threshold, first service after a
# purchase, test drive conversion and campaign attribution.
ACTIVE_DAYS = 90
INACTIVE_DAYS = 180
FIRST_SERVICE_DAYS = 365
CONVERSION_DAYS = 30
ATTRIBUTION_DAYS = 90

# A test drive is followed up by email within two hours.
FOLLOW_UP_MINUTES = 120

# A mobile number is a two-digit area code followed by nine digits.
PHONE_DIGITS = 11

# An email or phone shared by more customers than this is treated as a staff-entered placeholder.
MAX_CONTACT_HOLDERS = 20

# Rank cutoff for the top customers report, and the state whose ranking the audit recomputes.
TOP_RANK = 3
AUDITED_STATE = "SP"

# CRM values for transaction types and interaction outcomes. They are matched exactly.
PURCHASE = "purchase"
SERVICE = "service"
TEST_DRIVE = "test_drive"
INTERESTED = "interested"
OPT_OUT = "opt_out"
