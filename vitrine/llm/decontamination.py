"""Benchmark passages in documents, by winnowed fingerprints.

Runs of ``GRAM`` words are hashed, and of every ``WINDOW`` neighbouring hashes the smallest
is kept.  Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore share a
kept hash inside them.  Documents and items are joined on kept hashes, and each hit is
extended word by word on both sides, so hash collisions and shorter overlaps drop out.
Everything is DataFrame functions; only hits are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.operators.lineage import materialized

GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1  # shortest shared run that counts, in words
#: Long texts are read in stretches of so many words: every hash row carries its stretch.
STRETCH = 1000
#: Benchmark hashes are broadcast up to this many: 8 bytes each, some 64 MB in a hash table.
MAX_BROADCAST_GRAMS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    folded = (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
              .otherwise(F.translate(text, _UPPER, _LOWER)))
    return F.regexp_extract_all(folded, F.lit(_WORD), F.lit(0))


def _run_hash(words: Column, place: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, place + k) for k in range(size)))


def _places(count: Column) -> Column:
    """0 .. count - 1, empty if count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def stretches(docs: DataFrame) -> DataFrame:
    """Documents in stretches of ``STRETCH`` words, each with SPAN more on both sides.

    Columns: doc_id, n_words (of the text), words, first (place of the first of them) and
    core (place of the first that isn't from the stretch before).  A text without words has
    one stretch.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    cores = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH))

    def cut(core: Column) -> Column:
        first = F.greatest(core - SPAN, F.lit(0))
        return F.struct(core.alias("core"), first.alias("first"),
                        F.slice("words", first + 1, core - first + STRETCH + SPAN).alias("words"))

    return texts.select("doc_id", F.size("words").alias("n_words"), F.inline(F.transform(cores, cut)))


def fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """Adds a row for every kept hash: ``place`` of its first word, ``size``, ``gram``.

    ``texts`` has a column ``words``.  For each size in ``short`` all runs of that many
    words are kept too, with SPAN added to their size: items too short for a window are
    found whole.  One row for each text has the
    place -1 and no gram.
    """
    n = F.size("words")
    grams = texts.withColumn("_all", F.when(n >= SPAN, F.transform(
        _places(n - GRAM + 1), lambda i: _run_hash(F.col("words"), i, GRAM))).otherwise(
            F.array().cast("array<bigint>")))
    least = grams.withColumn("_least", F.transform(
        _places(F.size("_all") - WINDOW + 1),
        lambda i: F.least(*(F.get("_all", i + k) for k in range(WINDOW)))))
    # A hash is the smallest of some window if it equals the largest minimum around it.
    kept = F.filter(_places(F.size("_all")), lambda i: F.get("_all", i) == F.greatest(
        *(F.get("_least", i - k) for k in range(WINDOW))))

    def marked(places: Column, size: int) -> Column:
        return F.transform(places, lambda i: F.struct(i.alias("place"), F.lit(size).alias("size")))

    marks = [marked(F.array(F.lit(-1)), 0), marked(kept, GRAM)]
    marks += [marked(_places(n - size + 1), size + SPAN) for size in short]
    gram = F.when(F.col("size") == GRAM, F.get("_all", F.col("place")))
    for size in short:
        gram = gram.when(F.col("size") == size + SPAN, F.xxhash64(
            F.lit(size), _run_hash(F.col("words"), F.col("place"), size)))
    return (least.select(*texts.columns, "_all", F.explode(F.concat(*marks)).alias("_mark"))
            .select(*texts.columns, "_all", "_mark.place", "_mark.size")
            .withColumn("gram", gram).drop("_all"))


def _around() -> Column:
    """The words from WINDOW - 1 before a hash's place to the end of the last window with it."""
    return F.array(*(F.get("words", F.col("place") + k) for k in range(1 - WINDOW, SPAN)))


def _equal_run(mine: str, other: str, places: range) -> Column:
    """How many words are equal one after the other, going through ``places``."""
    length = F.lit(0)
    for k in reversed(places):
        length = F.when(F.get(mine, F.lit(k)) == F.get(other, F.lit(k)), length + 1).otherwise(0)
    return length


def benchmark_index(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """(hash, words around it, ids of the items with them), and sizes of short items."""
    texts = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.size("words")
    short = sorted(r[0] for r in texts.where(n < SPAN).select(n).distinct().collect())
    marks = fingerprints(texts, short).where(
        ((F.col("size") == GRAM) & (n >= SPAN)) | ((F.col("size") == n + SPAN) & (F.col("place") == 0)))
    return materialized(marks.groupBy("gram", "size", _around().alias("item_words")).agg(
        F.collect_set("item_id").alias("items"))), short


def find_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of every document that stand in a window of a benchmark item.

    ``docs``: doc_id, text.  ``items``: item_id, text.  A window is SPAN words of an item,
    or all of a shorter one.  Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the
    sorted item_ids) and contaminated.  A null or empty text has no words; items without
    words and null item_ids are never listed.  Rows with the same doc_id count as one.
    """
    index, short = benchmark_index(items)
    grams = index.select(F.col("gram").alias("_known")).distinct()
    # Hashes of the margins belong to the neighbouring stretches.
    marks = fingerprints(stretches(docs), short).where(
        "place < 0 and core = 0 or place + first >= core and place + first < core + " + str(STRETCH))
    columns = ("doc_id", "n_words", F.when(F.col("place") < 0, -1).otherwise(F.col("place") + F.col("first")).alias("place"),
               "size", "gram", _around().alias("doc_words"))
    is_hit = F.expr("place < 0 or _known is not null")
    if grams.count() <= MAX_BROADCAST_GRAMS:
        hits = marks.join(F.broadcast(grams), marks["gram"] == F.col("_known"), "left").where(is_hit).select(*columns)
    else:  # carry a few words with each hash instead of the text
        hits = marks.select(*columns).join(grams, F.col("gram") == F.col("_known"), "left").where(is_hit)

    middle = WINDOW - 1
    before = _equal_run("doc_words", "item_words", range(middle - 1, -1, -1))
    after = _equal_run("doc_words", "item_words", range(middle, middle + SPAN))
    spans = (hits.join(index, ["gram", "size"], "left")
             .select("doc_id", "n_words", "place", "items", "size", before.alias("_before"), after.alias("_after"))
             .withColumn("_found", F.when(F.col("size") == GRAM, (F.col("_after") >= GRAM)
                                          & (F.col("_before") + F.col("_after") >= SPAN))
                         .otherwise(F.col("_after") >= F.col("size") - SPAN))
             .withColumn("_found", F.col("_found") & F.col("items").isNotNull())
             .select("doc_id", "n_words", F.when(F.col("_found"), F.col("items")).alias("items"),
                     F.when(F.col("_found"), F.col("place") - F.when(F.col("size") == GRAM, F.col("_before"))
                            .otherwise(0)).alias("start"),
                     F.when(F.col("_found"), F.col("place") + F.when(F.col("size") == GRAM, F.col("_after"))
                            .otherwise(F.col("size") - SPAN)).alias("end")))
    earlier = (Window.partitionBy("doc_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    ids = F.transform(F.array_compact(F.array_distinct(F.flatten(F.collect_set("items")))),
                      lambda i: i.cast("string"))
    return (spans.withColumn("_fresh", fresh).groupBy("doc_id")
            .agg(F.max("n_words").cast("bigint").alias("n_words"),
                 F.coalesce(F.sum("_fresh"), F.lit(0)).cast("bigint").alias("n_hit"), F.array_sort(ids).alias("_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("_ids").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("_ids", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, row: Column | None = None) -> DataFrame:
    """The rows without benchmark windows, with all their columns.

    Each row is judged by its own text; rows may share a doc_id or have none.  ``row`` is
    different for every row and the same whenever ``docs`` is read; without it the rows are
    numbered in a stored copy.
    """
    if row is None:
        keyed = materialized(docs.withColumn("_row", F.monotonically_increasing_id()))
    else:
        keyed = docs.withColumn("_row", row)
    found = (find_benchmark_text(keyed.select(F.col("_row").alias("doc_id"), "text"), items)
             .where("contaminated").select(F.col("doc_id").alias("_row")))
    return keyed.join(found, "_row", "left_anti").select(*docs.columns)


def run_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of every document."""
    return find_benchmark_text(read_corpus(spark, base_dir, "documents"),
                               read_corpus(spark, base_dir, "benchmark"))
