"""Shops that are probably registered twice in the listing.

Two ids are a likely duplicate if they share an address, an email or a phone number and their
names differ by very few letters.  A head office's phone number may stand at a third of all
shops, so shops aren't paired by contact alone: names at most two edits apart have a common
form once up to two letters of each are left out, and only names that share a contact and
such a form are compared.  Shops with equal names and contacts are looked at once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import plain_text
from vitrine.operators.lineage import materialized
from vitrine.sources.tables import read_table

MAX_EDITS = 2
KINDS = ("address", "email", "phone")
#: A task makes about so many forms; few names make very many.
TASK_FORMS = 1_000_000


def without_letters(name: F.Column, letters: int) -> F.Column:
    """All forms of a text that lack at most so many letters; their number grows as its length to that power."""
    def one_less(text: F.Column) -> F.Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))

    forms = F.array(name)
    for _ in range(letters):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, one_less))))
    return forms


def shop_contacts(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(shop_id, name) and (shop_id, kind, contact), each once; what is empty in plain text is left out."""
    plain = materialized(listing.where("shop_id is not null").select(
        "shop_id", plain_text("shop_label").alias("name"), plain_text("street").alias("street"),
        plain_text("zip_code").alias("zip"), plain_text("email_address").alias("email"),
        F.regexp_replace("phone", "[^0-9]", "").alias("phone")))
    address = F.to_json(F.array("street", "zip"))
    contacts = {"address": F.when(F.col("street").isNotNull() & F.col("zip").isNotNull(), address),
                "email": F.col("email"), "phone": F.when(F.col("phone") != "", F.col("phone"))}
    each = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("contact")) for kind, value in contacts.items()])
    return (plain.where("name is not null").select("shop_id", "name").distinct(),
            plain.select("shop_id", F.inline(each)).where("contact is not null").distinct())


def alike_names(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``entries(entry, kind, contact, name)`` with one contact and different but alike names.

    Returns ``entry``, ``other_entry`` and ``name_distance``.
    """
    mixed = (entries.groupBy("kind", "contact").agg(F.min("name").alias("first"), F.max("name").alias("last"))
             .where("first < last").select("kind", "contact"))
    entries = materialized(entries.join(mixed, ["kind", "contact"]))
    made = entries.agg(F.sum(F.pow(F.char_length("name") + 1, F.lit(max_edits)))).first()[0] or 0
    # A fixed number of partitions: by the size of the names alone one task would make all forms.
    spread = entries.repartition(math.ceil(made / TASK_FORMS) + 1, "entry")
    forms = materialized(spread.select("entry", F.explode(F.transform(
        without_letters(F.col("name"), max_edits), lambda form: F.xxhash64("kind", "contact", form))).alias("form")))
    pairs = (forms.join(forms.withColumnRenamed("entry", "other_entry"), "form")
             .where("entry < other_entry").select("entry", "other_entry").distinct())
    return (pairs.join(entries.select("entry", "name"), "entry")
            .join(entries.select(F.col("entry").alias("other_entry"), F.col("name").alias("other_name")), "other_entry")
            .select("entry", "other_entry", F.levenshtein("name", "other_name").alias("name_distance"))
            .where(F.col("name_distance") <= max_edits))


def listing_duplicate_shops(listing: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of shop ids with alike names and a common contact: name_distance and what they share."""
    names, contacts = shop_contacts(listing)
    several = (contacts.groupBy("kind", "contact").agg(F.min("shop_id").alias("first"), F.max("shop_id").alias("last"))
               .where("first < last").select("kind", "contact"))
    holders = materialized(contacts.join(several, ["kind", "contact"]).join(names, "shop_id"))
    entries = materialized(holders.select("kind", "contact", "name").distinct()
                           .withColumn("entry", F.monotonically_increasing_id()))
    shops = materialized(holders.join(entries, ["kind", "contact", "name"]).select("entry", "kind", "shop_id"))
    equal = entries.select("entry", F.col("entry").alias("other_entry"), F.lit(0).alias("name_distance"))
    others = shops.select(F.col("entry").alias("other_entry"), F.col("shop_id").alias("other_id"))
    return (alike_names(entries, max_edits).union(equal).join(shops, "entry").join(others, "other_entry")
            .where("shop_id < other_id or (shop_id > other_id and entry != other_entry)")
            .groupBy(F.least("shop_id", "other_id").alias("shop_id"), F.greatest("shop_id", "other_id").alias("other_shop_id"))
            .agg(F.min("name_distance").alias("name_distance"),
                 F.array_compact(F.array(*[F.when(F.max(F.col("kind") == kind), kind) for kind in KINDS])).alias("shared")))


def run_listing_duplicate_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_duplicate_shops(read_table(spark, base_dir, "listing_extract"))
