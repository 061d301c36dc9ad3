"""Defaults shared by the marts: business calendar, time zone and currency."""

from __future__ import annotations

# Reporting day the marts are built for; "yesterday" is the day before it.
AS_OF = "2026-11-01"
# The single finalised day read by the one-day marts (engagement, referrals, scoring).
DEFAULT_DAY = "2026-10-30"

# The shop reports in Seoul time, which has no daylight saving: UTC+9.
LOCAL_UTC_OFFSET_HOURS = 9
LOCAL_UTC_OFFSET_US = LOCAL_UTC_OFFSET_HOURS * 3600 * 1_000_000
US_PER_DAY = 86_400 * 1_000_000

# KRW per unit of a non-KRW ad account currency when an insight is normalised.
FX_TO_KRW = 1350.0

# Source spellings that identify paid-social traffic on the site.
META_SOURCES = ("meta_asc", "meta", "facebook", "facebook.com", "m.facebook.com")
SOCIAL_CONTENT_SOURCES = ("meta_asc", "meta", "facebook", "fb", "ig", "instagram")
