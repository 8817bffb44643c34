"""Reputation zones and contract status labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "actif"
TERMINATED = "résilié"

RATING_THRESHOLD = 4.2
REVIEW_THRESHOLD = 50
MISSING_ZONE = "green"

# Zones from worst to best; used to pick a shop's worst zone in a period.
ZONE_ORDER = ["red", "orange", "grey", "green"]


def reputation_zone(rating: Column | str = "rating",
                    total_reviews: Column | str = "total_reviews",
                    threshold: float = RATING_THRESHOLD,
                    min_reviews: int = REVIEW_THRESHOLD,
                    missing: str = MISSING_ZONE) -> Column:
    """Four-way zone from rating and review count.

    rating < threshold and reviews < min_reviews  -> orange
    rating < threshold and reviews >= min_reviews -> red
    rating >= threshold and reviews < min_reviews -> grey
    rating >= threshold and reviews >= min_reviews -> green
    either value null                              -> ``missing``
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    n = F.col(total_reviews) if isinstance(total_reviews, str) else total_reviews
    low = r < F.lit(threshold)
    few = n < F.lit(min_reviews)
    return (F.when(r.isNull() | n.isNull(), F.lit(missing))
            .when(low & few, F.lit("orange"))
            .when(low, F.lit("red"))
            .when(few, F.lit("grey"))
            .otherwise(F.lit("green")))


def zone_rank(zone: Column | str) -> Column:
    """0 for red (worst) up to 3 for green."""
    z = F.col(zone) if isinstance(zone, str) else zone
    expr = None
    for i, name in enumerate(ZONE_ORDER):
        expr = (F.when(z == name, F.lit(i)) if expr is None else expr.when(z == name, F.lit(i)))
    return expr


def zone_from_rank(rank: Column | str) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = None
    for i, name in enumerate(ZONE_ORDER):
        expr = (F.when(r == i, F.lit(name)) if expr is None else expr.when(r == i, F.lit(name)))
    return expr


def status_label(inactive: Column | str) -> Column:
    """'résilié' when the inactive flag is non-zero, else 'actif' (null is active)."""
    c = F.col(inactive) if isinstance(inactive, str) else inactive
    return F.when(c.isNotNull() & (c != 0), F.lit(TERMINATED)).otherwise(F.lit(ACTIVE))
