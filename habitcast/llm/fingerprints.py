"""Document fingerprints from the words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that for it as was with be by on not he or are this from at "
    "der die und das von zu den mit ist des auf ein eine dem nicht sich im als "
    "le la les de et un une du en que est pour qui dans au par sur ne pas "
    "el los las y que una por con para del se su al lo como"
).split()
CHAIN, MARK = 3, "\u0001"
#: Common words stand before at least one in so many content words where a text is in one of these languages.
RAREST = 20


def fingerprint(text: Column) -> Column:
    """The set of a text's spots, as a sorted array of 32-bit hashes.

    A spot is a chain of three content words that follows one or more common words; common words
    within the chain are skipped. Page furniture such as menus holds few common words and so hardly
    counts. Where common words stand before fewer than one in ``RAREST`` content words of the whole
    text, as in other languages that quote a title, a chain is taken from every word on. Case, marks
    and white space don't matter. Null and empty texts, and those without letters or digits, have no
    spots.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    anchors = "|".join(dict.fromkeys(ANCHORS))
    marked = F.regexp_replace(plain, rf"(?<![^ ])(?:{anchors})(?: |$)", MARK)
    trimmed = F.ltrim(F.rtrim(marked, F.lit(MARK + " ")))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
    # an array of one, so that the words are made once however often they are used
    return F.transform(F.array(words), lambda w: F.array_sort(F.array_distinct(_chains(w))))[0]


def _chains(words: Column) -> Column:
    following = F.arrays_zip(*[F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}")
                               for i in range(CHAIN)])
    marked = F.filter(following, lambda c: c["w0"].startswith(MARK))
    anchored = F.size(F.filter(words, lambda w: w.startswith(MARK)))
    chosen = F.when(anchored * RAREST >= F.size(words), marked).otherwise(following)
    return F.transform(chosen, lambda c: F.hash(F.translate(F.concat_ws(" ", *[c[f"w{i}"] for i in range(CHAIN)]), MARK, "")))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 where it can't reach ``least``.

    The smaller set's size over the larger one's bounds the similarity, so pairs of too different
    sizes are never intersected. Two empty fingerprints are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < large * least, 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def length_class(size: Column, percent: int) -> Column:
    """Sets whose sizes allow a similarity of ``percent`` are in the same or neighbouring classes."""
    return F.floor(F.log(F.greatest(size, F.lit(1)).cast("double")) / -F.log(F.lit(percent / 100))).cast("int")


def similar_fingerprints(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs ``(a, b, likeness)`` of different fingerprints that are alike by ``percent`` or more.

    ``prints`` has ``doc_id`` and ``spots`` (:func:`fingerprint`). Of documents with equal
    fingerprints only the smallest id takes part. Sets are partitioned by length class. Within two
    neighbouring classes, similar sets must share one of their few rarest spots, so only those are
    joined, and survivors are compared through the length bound.
    """
    classes = prints.where(F.size("spots") > 0).groupBy("spots").agg(F.min("doc_id").alias("doc_id"))
    spots = classes.select("doc_id", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    ranked = (spots.join(spots.groupBy("spot").count(), "spot").groupBy("doc_id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("count", "spot"))).alias("ranked")))
    rare = F.slice("ranked", F.lit(1), (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))
    keys = ranked.select("doc_id", "size", length_class(F.col("size"), percent).alias("class"), F.explode(rare["spot"]).alias("spot"))
    one = keys.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "spot",
                      F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    two = keys.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "spot", "class")
    pairs = one.join(two, ["class", "spot"]).where(
        "(size_a < size_b or (size_a = size_b and a < b))").where(
        F.col("size_a") * 100 >= F.col("size_b") * percent).select("a", "b").distinct()
    left, right = (classes.select(F.col("doc_id").alias(n), F.col("spots").alias(f"spots_{n}")) for n in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("likeness", likeness(F.col("spots_a"), F.col("spots_b"), percent / 100))
            .where(F.col("likeness") >= percent / 100).select("a", "b", "likeness"))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they are.

    ``rows`` has ``doc_id``, ``text``, ``edited`` and ``next_text``. Fingerprints are returned as
    numbers joined by commas, beside the likeness of the text to both other texts.
    """
    texts = rows.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), "edited", "next_text")
    spots = texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         *[fingerprint(F.col(c)).alias(f"{c}_spots") for c in ("text", "edited", "next_text")])
    return spots.select(
        "doc_id", "n_chars", "edited_sha256",
        F.array_join(F.col("text_spots").cast("array<string>"), ",").alias("fingerprint"),
        F.array_join(F.col("edited_spots").cast("array<string>"), ",").alias("edited_fingerprint"),
        likeness(F.col("text_spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("text_spots"), F.col("next_text_spots")).alias("near_next"))
