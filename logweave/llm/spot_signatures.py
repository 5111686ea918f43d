"""Document fingerprints from chains of content words that follow common words.

Common words (anchors) are spread evenly over running text but rare in menus
and lists.  Each place where content follows an anchor gives one signature,
the chain of the next ``CHAIN`` content words, anchors in between skipped.
Stretches without anchors, as in lists, tables and other languages, get further
chains chosen by their hashes, so that every word of them lies in one.  A
document's fingerprint is the set of its signatures; two documents are as
alike as the Jaccard similarity of their sets.

Everything is made of built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.steps import saved

CHAIN = 3
#: A stretch of so many content words without an anchor gets further chains.
STRETCH = 12
#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the", "a", "an", "of", "to", "and", "in", "is", "was", "are", "for", "that", "this", "with", "it", "be",
    "der", "die", "das", "und", "den", "dem", "des", "ist", "ein", "eine", "im", "von", "zu", "mit", "nicht",
    "le", "la", "les", "des", "du", "et", "un", "une", "est", "en", "que", "qui", "dans", "pour",
    "el", "los", "las", "de", "del", "y", "una", "es", "por", "con", "para", "se", "su",
)
_MARK = "\u0001"


def _further(marked: Column) -> Column:
    """Signatures of the stretches without anchors: of any ``CHAIN`` neighbouring chains the one with the least hash."""
    more = f"(?: [^ .{_MARK}]+)"
    # A text without any anchor is such a stretch whatever its length.
    whole = f"(?<=^ {_MARK})[^ .]+{more}{{{CHAIN},}}+(?= {_MARK}?[.])"
    stretches = F.regexp_extract_all(marked, F.lit(f"{_MARK}([^ .]+{more}{{{STRETCH - 1},}}+|{whole})"), F.lit(1))

    def chains(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), F.size(words) - (CHAIN - 1))
        return F.transform(starts, lambda w, i: _hashed(F.concat_ws(" ", w, *(F.get(words, i + k) for k in range(1, CHAIN)))))

    def least(found: Column) -> Column:
        return F.transform(found, lambda c, i: F.least(c, *(F.get(found, i + k) for k in range(1, CHAIN))))

    return F.flatten(F.transform(F.transform(F.transform(stretches, lambda s: F.split(s, " ")), chains), least))


def _hashed(chain: Column) -> Column:
    return F.shiftright(F.xxhash64(chain), 32).cast("int")


def signatures(text: Column) -> Column:
    """The distinct signatures of a text as ascending 32-bit hashes.

    The start of a text counts as an anchor, so any text with a content word has
    a signature; chains end early at the end of the text.  A text without any
    has one signature, made of the whole text; null and empty texts have none.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit(" " + _MARK + " "), F.trim(plain), F.lit(" ." * CHAIN + " "))
    anchor = " (?:" + "|".join(dict.fromkeys(ANCHORS)) + ")(?= )"
    marked = F.regexp_replace(padded, anchor, " " + _MARK)
    # An anchor marks the content word after it; one before another anchor goes.
    marked = F.regexp_replace(marked, f"{_MARK} (?!{_MARK})", _MARK)
    marked = F.regexp_replace(marked, f"{_MARK} ", "")
    chain = F.lit(f" {_MARK}(?=([^ .]+(?: [^ ]+){{{CHAIN - 1}}}))")

    def found(m: Column) -> Column:
        chains = F.regexp_extract_all(m, chain, F.lit(1))
        return F.concat(F.transform(chains, lambda c: _hashed(F.translate(c, _MARK, ""))), _further(m))

    whole = F.array(_hashed(text))
    none = F.array().cast("array<int>")

    def chosen(hashed: Column) -> Column:
        return F.when(F.size(hashed) > 0, F.sort_array(F.array_distinct(hashed))).when(text != "", whole).otherwise(none)

    # Arrays of one element, so that the marked text and its hashes are made once.
    return F.get(F.transform(F.transform(F.array(marked), found), chosen), F.lit(0))


def as_text(signature_set: Column) -> Column:
    """A fingerprint as text: its signatures as hexadecimal numbers of eight digits."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    Sets whose sizes alone keep them below ``at_least`` give 0 without a look
    at their elements.
    """
    most = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(most < at_least, 0.0).otherwise(exact)


def alike_documents(docs: DataFrame, at_least: float = 0.75) -> DataFrame:
    """Pairs of documents whose fingerprints are at least so alike: ``first_id, second_id, likeness``.

    Equal fingerprints form a class that takes part once, as its smallest
    ``doc_id``; each other member is paired with it alone.  Classes are dealt to
    partitions by set length, as only lengths within a factor of ``at_least``
    can match, and meet if they share one of their rarest signatures (as many as
    a match could not all lack).

    Null and empty texts match nothing; other
    columns are ignored; an empty table gives no rows.
    """
    own = docs.select("doc_id", signatures(F.col("text")).alias("set")).where(F.size("set") > 0)
    own = own.withColumn("first_id", F.min("doc_id").over(Window.partitionBy("set"))).transform(saved)
    copies = own.where("doc_id <> first_id").select("first_id", F.col("doc_id").alias("second_id"), F.lit(1.0).alias("likeness"))
    classes = own.where("doc_id = first_id").select("doc_id", "set", F.size("set").alias("n")).distinct()
    each = classes.select("doc_id", "n", F.explode("set").alias("signature"))
    often = each.groupBy("signature").agg(F.count("*").alias("often"))
    rarest = Window.partitionBy("doc_id").orderBy("often", "signature")
    # Lengths of one band or of neighbouring bands can match.
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(1 / at_least))).cast("int")
    prefix = (
        each.join(often, "signature")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * at_least) + 1)
        .where("often > 1")
        .select("doc_id", "n", "signature", band.alias("band"))
    )
    left = prefix.select(F.col("doc_id").alias("first_id"), F.col("n").alias("n1"), "signature", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"))
    right = prefix.select(F.col("doc_id").alias("second_id"), F.col("n").alias("n2"), "signature", "band")
    near = (F.col("n1") >= at_least * F.col("n2")) & (F.col("n2") >= at_least * F.col("n1"))
    pairs = left.join(right, ["signature", "band"]).where(near & (F.col("first_id") < F.col("second_id")))
    pairs = pairs.select("first_id", "second_id").distinct()
    compared = (
        pairs.join(classes.select(F.col("doc_id").alias("first_id"), F.col("set").alias("a")), "first_id")
        .join(classes.select(F.col("doc_id").alias("second_id"), F.col("set").alias("b")), "second_id")
        .select("first_id", "second_id", likeness(F.col("a"), F.col("b"), at_least).alias("likeness"))
        .where(F.col("likeness") >= at_least)
    )
    return compared.unionByName(copies)
