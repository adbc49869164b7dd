"""Document fingerprints after SpotSigs, computed by Spark's own functions.

Common words are the anchors: each one, together with the next content words
after it, is a spot signature.  Navigation text and boilerplate hold few such
words, so the signatures follow the prose.  A fingerprint is the set of a
text's signatures; texts are compared by the Jaccard similarity of their sets.
"""

from __future__ import annotations

from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

# Very frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the", "a", "is", "was", "and", "of", "to", "in", "that",
    "der", "die", "das", "und", "ist", "den", "von",
    "le", "la", "les", "et", "est", "des", "du", "un", "une",
    "el", "los", "las", "y", "es", "que", "por", "de", "en",
)
CHAIN = 2
BLOCK_DOCUMENTS = 1024
LETTER, SEPARATOR = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def with_signatures(df: DataFrame, texts: dict[str, str], anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> DataFrame:
    """``df`` with the signature set of each text column, under the names that ``texts`` maps them to.

    A signature is an anchor's next content words, up to ``chain`` of them.  The
    start of the text is an anchor too, so every text with a content word has
    a signature; one without any is represented by its whole text.  Sets are
    sorted arrays of 32-bit hashes.
    """
    anchor = f"(?:{'|'.join(anchors)})"
    gap = rf"{SEPARATOR}++(?:{anchor}{SEPARATOR}++)*+"
    # Of several anchors in a row only the last one is a match; the others would give the same signature.
    pattern = rf"(?<!{LETTER})(?={anchor}{SEPARATOR}++(?!{anchor}{SEPARATOR})({LETTER}++{f'(?:{gap}{LETTER}++' * (chain - 1)}{')?' * (chain - 1)}))"
    start = F.lit(f"{anchors[0]} ")
    df = df.withColumns({n: F.concat(start, F.translate(F.coalesce(t, F.lit("")), ascii_uppercase, ascii_lowercase)) for t, n in texts.items()})
    df = df.withColumns({n: F.struct(F.hash(n).alias("whole"), F.regexp_extract_all(n, F.lit(pattern), F.lit(1)).alias("spots"))
                         for n in texts.values()})
    df = df.withColumns({n: F.struct(F.col(n).whole.alias("whole"), F.transform(F.col(n).spots, lambda s: F.hash(s)).alias("spots"))
                         for n in texts.values()})
    return df.withColumns({n: F.when(F.size(F.col(n).spots) > 0, F.array_sort(F.array_distinct(F.col(n).spots)))
                           .otherwise(F.array(F.col(n).whole)) for n in texts.values()})


def as_text(signatures: str) -> Column:
    """A signature set as one string of hexadecimal digits, eight for each signature."""
    digits = F.transform(signatures, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 0 when either is null."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(shared / (F.size(a) + F.size(b) - shared), F.lit(0.0))


def similar_documents(signed: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of documents whose signature sets reach ``threshold``, as ``(doc_id, other_id, likeness)``.

    ``signed`` has ``doc_id`` and the sorted array ``signatures``.  Documents
    are partitioned by set length so that a pair within the threshold lies in
    the same or the next partition.  Only each set's first signatures, of
    which similar sets must share one, are indexed, and pairs whose lengths
    rule the threshold out are pruned before their sets are compared.  Equal
    sets meet once: members of a class are paired with its smallest id only.
    """
    classes = signed.groupBy("signatures").agg(F.min("doc_id").alias("doc_id")).withColumn("n", F.size("signatures"))
    band = F.floor(F.log(F.col("n")) / F.lit(-log(threshold))).cast("int")
    prefix = F.slice("signatures", F.lit(1), F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9).cast("int") + 1)
    spots = classes.select("doc_id", "n", band.alias("band"), F.explode(prefix).alias("spot"))
    longer = spots.select(F.col("doc_id").alias("other_id"), F.col("n").alias("m"), "spot",
                          F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    near = (F.col("n") < F.col("m")) | ((F.col("n") == F.col("m")) & (F.col("doc_id") < F.col("other_id")))
    pairs = spots.join(longer, ["band", "spot"]).where(near & (F.col("n") >= threshold * F.col("m") - 1e-9)).select("doc_id", "other_id").distinct()
    sets = classes.select("doc_id", "signatures")
    other = classes.select(F.col("doc_id").alias("other_id"), F.col("signatures").alias("other"))
    compared = (pairs.join(sets, "doc_id").join(other, "other_id")
                .select("doc_id", "other_id", likeness(F.col("signatures"), F.col("other")).alias("likeness"))
                .where(F.col("likeness") >= threshold))
    copies = (signed.join(classes.select(F.col("doc_id").alias("first_id"), "signatures"), "signatures")
              .where("doc_id <> first_id").select(F.col("first_id").alias("doc_id"), F.col("doc_id").alias("other_id"), F.lit(1.0).alias("likeness")))
    return compared.unionByName(copies)


def with_next(docs: DataFrame, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Each document with the text of the next one by descending ``doc_id``; the first follows the last.

    Documents are grouped into blocks of neighbouring ids, and the first of
    each block is also put at the end of the one before, so texts are shuffled
    once and no task sees more than a few blocks.  Null ids come last.
    """
    lowest, highest, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    lowest, highest = lowest or 0, highest or 0
    width = max(1, (highest - lowest + 1) * block // max(n, 1))
    place = F.coalesce(F.expr(f"({highest} - doc_id) div {width}"), F.lit((highest - lowest) // width + 1))
    placed = docs.select("doc_id", "text", place.alias("block"))
    heads = placed.groupBy("block").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("block")
    last = F.max("block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("block", "doc_id", F.coalesce(F.lag("block").over(order), last).alias("also"))
    key = F.struct(F.col("doc_id").isNull().alias("none"), (-F.col("doc_id")).alias("by"), F.xxhash64("text").alias("text"))
    rows = placed.join(heads.select("block", F.col("doc_id").alias("head_id"), "also"), "block").select(
        "doc_id", "text", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("head_id")), F.array(
            F.struct(F.col("block"), F.lit(0).alias("guest")), F.struct(F.col("also").alias("block"), F.lit(1).alias("guest"))))
            .otherwise(F.array(F.struct(F.col("block"), F.lit(0).alias("guest"))))).alias("at"))
    inside = Window.partitionBy("at.block").orderBy("at.guest", key)
    return rows.withColumn("next_text", F.lead("text").over(inside)).where("at.guest = 0").select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text after half of it is replaced.

    The second half of the text gives way to the beginning of the next
    document.  Null texts count as empty.  ``near_edited`` and ``near_next``
    are the likeness to the edited text and to the next document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(docs).select("doc_id", text.alias("text"), F.coalesce("next_text", F.lit("")).alias("next_text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                                              F.substring("next_text", F.lit(1), half)))
    signed = with_signatures(rows, {"text": "own", "edited": "changed", "next_text": "next"})
    return signed.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its neighbour."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))
