"""Declared schemas of the inputs and outputs, as Spark DDL strings.

Reading with a declared schema keeps types stable whatever the file holds:
postal codes stay text with their leading zeros, 0/1 flags stay integers and
an empty input still has its columns.
"""

from __future__ import annotations

LISTING_EXTRACT = (
    "shop_id BIGINT, shop_label STRING, franchise_label STRING, shop_status STRING, "
    "completion_rate DOUBLE, display_name STRING, google_description STRING, "
    "facebook_description STRING, services STRING, has_service_description INT, "
    "categories_primary_category STRING, has_additional_categories INT, opening_date DATE, "
    "phone STRING, street STRING, city STRING, zip_code STRING, country_code STRING, "
    "email_address STRING, service_areas STRING, website_url STRING, opening_hours STRING, "
    "special_hours STRING, more_hours STRING, has_facebook INT, has_instagram INT, "
    "has_linkedin INT, has_pinterest INT, has_x INT, has_logo INT, has_cover INT"
)

REVIEW_EXTRACT = (
    "review_id BIGINT, erp_shop_id BIGINT, page_id STRING, shop_label STRING, "
    "franchise_label STRING, shop_status STRING, rating INT, review_text STRING, "
    "review_reply STRING, created_at TIMESTAMP, replied_at TIMESTAMP, ingested_at TIMESTAMP"
)

LIAISON_EXTRACT = (
    "erp_shop_id BIGINT, shop_label STRING, franchise_id BIGINT, statut_du_shop STRING, "
    "facebook_page_id STRING, gmb_page_id STRING, instagram_page_id STRING, "
    "linkedin_organization_page_id STRING, linkedin_profile_page_id STRING"
)

LOOKUP_MEDIA_TOOLS = (
    "erp_shop_id STRING, shop_label STRING, franchise_id BIGINT, franchise_label STRING"
)

LOOKUP_MYSPACE = "erp_shop_id STRING, gmb_page_id STRING, inactive INT"

DAILY_PAGES_REVIEWS = (
    "erp_shop_id STRING, shop_label STRING, page_id STRING, date DATE, rating DOUBLE, "
    "rating_count BIGINT, nb_replies BIGINT, media STRING"
)

TRAFFIC_MEASURES = [
    "business_impressions_desktop_maps", "business_impressions_desktop_search",
    "business_impressions_desktop", "business_impressions_mobile_maps",
    "business_impressions_mobile_search", "business_impressions_mobile",
    "business_impressions", "business_conversations", "business_direction_requests",
    "call_clicks", "website_clicks", "clicks", "business_bookings",
    "business_food_orders", "actions_total",
]

GOOGLE_PAGES_PERFORMANCE_REPORT = "page_id STRING, date DATE, " + ", ".join(
    f"{m} BIGINT" for m in TRAFFIC_MEASURES)

# Boolean presence flags of a completion snapshot, in output order, and the
# two 0/1 integers copied from the listing.
COMPLETION_FLAGS = [
    "has_display_name", "has_google_description", "has_facebook_description",
    "has_services", "has_service_description", "has_categories",
    "has_additional_categories", "has_opening_date", "has_phone", "has_street",
    "has_city", "has_zip_code", "has_country_code", "has_email", "has_service_areas",
    "has_website_url", "has_hours", "has_special_hours", "has_more_hours",
    "has_facebook", "has_instagram", "has_linkedin", "has_pinterest", "has_x",
    "has_logo", "has_cover",
]
COPIED_INT_FLAGS = ["has_service_description", "has_additional_categories"]
BOOLEAN_FLAGS = [f for f in COMPLETION_FLAGS if f not in COPIED_INT_FLAGS]

COMPLETION_SNAPSHOT = (
    "period DATE, shop_id BIGINT, shop_label STRING, franchise_label STRING, "
    "shop_status STRING, completion_rate BIGINT, " + ", ".join(
        f"{f} {'INT' if f in COPIED_INT_FLAGS else 'BOOLEAN'}" for f in COMPLETION_FLAGS)
)

REVIEW_REPLY_SNAPSHOT = (
    "erp_shop_id BIGINT, date DATE, shop_label STRING, franchise_label STRING, "
    "shop_status STRING, total_reviews BIGINT, answered_reviews BIGINT, response_rate DOUBLE"
)

LIAISONS_SNAPSHOT = (
    "date DATE, erp_shop_id BIGINT, shop_label STRING, franchise_id BIGINT, "
    "shop_status STRING, has_fb BIGINT, has_gmb BIGINT, has_insta BIGINT, "
    "has_lkdin_page BIGINT, has_lkdin_profil BIGINT, total_page BIGINT"
)

# Stored histories have the shape of the snapshots that fill them.
COMPLETION_HISTORY = COMPLETION_SNAPSHOT
REVIEW_REPLY_HISTORY = REVIEW_REPLY_SNAPSHOT
LIAISON_HISTORY = LIAISONS_SNAPSHOT

INPUT_SCHEMAS = {
    "listing_extract": LISTING_EXTRACT,
    "review_extract": REVIEW_EXTRACT,
    "liaison_extract": LIAISON_EXTRACT,
    "lookup_media_tools": LOOKUP_MEDIA_TOOLS,
    "lookup_myspace": LOOKUP_MYSPACE,
    "daily_pages_reviews": DAILY_PAGES_REVIEWS,
    "google_pages_performance_report": GOOGLE_PAGES_PERFORMANCE_REPORT,
    "completion_history": COMPLETION_HISTORY,
    "review_reply_history": REVIEW_REPLY_HISTORY,
    "liaison_history": LIAISON_HISTORY,
}


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]
