"""Presence flags and link indicators.

"Present" means not null: empty text, 0 and false are present values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Completion snapshot: (source column in the listing extract, flag name), in
# output order.  A source of None marks the two integer flags that are copied
# unchanged instead of being null-tested.
COMPLETION_FLAG_SOURCES = [
    ("display_name", "has_display_name"),
    ("google_description", "has_google_description"),
    ("facebook_description", "has_facebook_description"),
    ("services", "has_services"),
    (None, "has_service_description"),
    ("categories_primary_category", "has_categories"),
    (None, "has_additional_categories"),
    ("opening_date", "has_opening_date"),
    ("phone", "has_phone"),
    ("street", "has_street"),
    ("city", "has_city"),
    ("zip_code", "has_zip_code"),
    ("country_code", "has_country_code"),
    ("email_address", "has_email"),
    ("service_areas", "has_service_areas"),
    ("website_url", "has_website_url"),
    ("opening_hours", "has_hours"),
    ("special_hours", "has_special_hours"),
    ("more_hours", "has_more_hours"),
    ("has_facebook", "has_facebook"),
    ("has_instagram", "has_instagram"),
    ("has_linkedin", "has_linkedin"),
    ("has_pinterest", "has_pinterest"),
    ("has_x", "has_x"),
    ("has_logo", "has_logo"),
    ("has_cover", "has_cover"),
]

# Linked social pages: (page id column in the liaison extract, indicator).
LINK_INDICATORS = [
    ("facebook_page_id", "has_fb"),
    ("gmb_page_id", "has_gmb"),
    ("instagram_page_id", "has_insta"),
    ("linkedin_organization_page_id", "has_lkdin_page"),
    ("linkedin_profile_page_id", "has_lkdin_profil"),
]

# The page count leaves out the Google profile page.
TOTAL_PAGE_INDICATORS = ["has_fb", "has_insta", "has_lkdin_page", "has_lkdin_profil"]


def presence_flags(sources=COMPLETION_FLAG_SOURCES) -> list[Column]:
    """Boolean "is filled in" flags; integer flags without a source pass through."""
    return [F.col(flag) if src is None else F.col(src).isNotNull().alias(flag)
            for src, flag in sources]


def presence_indicators(sources=LINK_INDICATORS) -> list[Column]:
    """0/1 BIGINT indicators of non-null columns."""
    return [F.col(src).isNotNull().cast("long").alias(name) for src, name in sources]
