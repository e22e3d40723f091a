"""Find benchmark items inside documents, by size-partitioned MinHash containment search.

An item's containment in a document is the share of its shingles that the document holds. A short
item inside a long document has a tiny Jaccard similarity to it, so no one signature length suits
all documents. They are partitioned by size instead, in powers of two, and each partition gets the
number of MinHash bins at which a contained item still stands out.

Signatures use one permutation: a shingle's bin is the leading bits of its hash, and the signature
holds the smallest hash of each bin. Pairs that agree in enough bins are candidates, and are
verified on the shingles themselves. Everything is built-in expressions.
"""

from math import ceil, log, log2

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.staging import (
    broadcast_if_small,
    select_id_and_text,
    stage,
    sanitize_text,
)

MAX_FALSE_NEGATIVE_RATE = 1e-9

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SIZE_PARTITIONS = 32
# A shingle that more items than this have is a stock phrase, such as their template's.
_COMMON_SHINGLE_THRESHOLD = 16


def find_contained_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """The pairs of ``doc_id`` and ``item_id`` whose ``containment`` is ``min_percent`` or more.

    Words are runs of letters and digits in lower case, so layout and punctuation don't hide an
    item. No pair is false, and a true one is missed with a chance of about `MISS_CHANCE`.

    A text with fewer words than a shingle is one shingle, so such an item matches only a document
    of just those words. A text that is null or has no words matches nothing, nor does a document
    with a null id. Texts of any length are read whole. Rows that repeat an id give one pair, with
    their highest containment. Other columns are ignored, and either table may be empty.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the containment must be above 0 and at most 100 percent")
    docs = select_id_and_text(docs)
    items = stage(
        _build_item_shingle_sets(items, shingle_words, min_percent), "benchmark-items"
    )
    entries = _explode_hashes_with_previous(items, "item", "needed").withColumnRenamed(
        "below", "item_below"
    )
    entries = stage(entries.distinct(), "benchmark-hashes")
    index = stage(_drop_common_shingles(entries), "benchmark-index")
    candidates = stage(
        _candidates(docs, index, shingle_words, min_percent), "candidates"
    )

    suspects = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    return (
        _compute_containment(
            candidates, _find_matching_shingles(suspects, entries, shingle_words), items
        )
        .filter(col("containment") >= min_percent / 100)
        .join(broadcast_if_small(items.select("item", "item_id")), "item")
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """For each row of ``docs``: whether it is ``contaminated``, by how many items, and the worst.

    ``item_id`` and ``containment`` are those of the item that is most contained, the smallest id
    among equals; they are null and 0 for a clean document. See `find_contained_items`.
    """
    pairs = find_contained_items(docs, items, shingle_words, min_percent)
    worst = pairs.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id")
        .join(worst, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """The rows of the documents that hold no item, with all their columns as they are."""
    pairs = find_contained_items(docs, items, shingle_words, min_percent)
    leaked = stage(pairs.select("doc_id"), "contaminated")
    return docs.join(broadcast_if_small(leaked), "doc_id", "anti").to(docs.schema)


def choose_bin_bits(min_shared: int, min_percent: int) -> tuple[list[int], float]:
    """How many leading bits name a bin in each size partition, and the chance that they allow.

    A document of up to ``u`` shingles and an item contained in it have at most ``u / threshold``
    shingles between them. So a shared shingle is hidden by a smaller hash in its bin with a chance
    below half that many over the number of bins. This chance is held so low that all of
    ``min_shared`` shingles are hidden only by `MISS_CHANCE`.
    """
    hidden = min(0.5, MAX_FALSE_NEGATIVE_RATE ** (1 / min_shared))
    spare_bits = ceil(log2(100 / min_percent / (2 * hidden)))
    return [
        min(64, max(1, size + spare_bits)) for size in range(_SIZE_PARTITIONS)
    ], hidden


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    )


def _join_words(words: Column) -> Column:
    return array_join(words, " ")


def _shingles(width: int, represent) -> Column:
    """Every run of ``width`` of the ``words``, as ``represent`` turns it into one value."""
    starts = sequence(lit(1), greatest(F.size("words") - width + 1, lit(1)))
    return transform(starts, lambda start: represent(F.slice("words", start, width)))


def _build_item_shingle_sets(
    items: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Each item's ``shingles``, their sorted ``hashes``, and how many a match has ``needed``.

    Items with the same words share an ``item`` key, and are searched for once.
    """
    worded = _with_words(items.select("item_id", sanitize_text().alias("text")))
    sets = worded.filter(F.size("words") > 0).select(
        "item_id",
        unhex(sha2(_join_words(col("words")), 256)).alias("item"),
        array_distinct(_shingles(width, _join_words)).alias("shingles"),
        sort_array(array_distinct(_shingles(width, xxhash64))).alias("hashes"),
    )
    return sets.withColumn(
        "needed", F.ceil(F.size("shingles").cast("long") * min_percent / 100)
    )


def _explode_hashes_with_previous(rows: DataFrame, *kept: str) -> DataFrame:
    """A row for each ``hash`` of the sorted ``hashes``, with the next smaller as ``below``."""
    each = rows.select(
        *kept, "hashes", posexplode_outer("hashes").alias("place", "hash")
    )
    return each.select(*kept, "hash", get("hashes", col("place") - 1).alias("below"))


def _is_bin_minimum(below: str) -> Column:
    return expr(f"NOT shiftright({below}, shift) <=> shiftright(hash, shift)")


def _drop_common_shingles(entries: DataFrame) -> DataFrame:
    """The items' ``entries`` without those that would pair a document with very many items.

    An item gives up its most common shingles, but fewer than a match has ``needed``. That number
    falls by as many, so a document that contains the item still meets it among the rest.
    """
    uses = entries.groupBy("hash").agg(count("*").alias("uses"))
    stock = stage(uses.filter(col("uses") > _COMMON_SHINGLE_THRESHOLD), "stock-phrases")
    of_item = Window.partitionBy("item")
    place = row_number().over(of_item.orderBy(desc_nulls_last("uses"), "hash"))
    return (
        entries.join(broadcast_if_small(stock), "hash", "left")
        .withColumn("is_spared", col("uses").isNotNull() & (place < col("needed")))
        .withColumn("needed", col("needed") - count_if("is_spared").over(of_item))
        .filter("NOT is_spared")
        .select(*entries.columns)
    )


def _candidates(
    docs: DataFrame, index: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """The pairs of ``doc_id`` and ``item`` whose signatures agree in enough bins.

    A hash is the minimum of its bin if the next smaller hash lies in another. So one index of the
    items' hashes and their neighbours holds their signatures for all size partitions.
    """
    [[min_shared]] = index.agg(F.min("needed")).collect()
    bits, hidden = choose_bin_bits(min_shared or 1, min_percent)

    partition = F.ceil(F.log2(F.size("hashes"))).cast("int")
    hashed = (
        _with_words(docs.dropna(subset="doc_id"))
        .withColumn("hashes", sort_array(_shingles(width, xxhash64)))
        .withColumn("shift", 64 - get(lit(np.array(bits, np.int32)), partition))
    )
    signatures = _explode_hashes_with_previous(hashed, "doc_id", "shift").filter(
        _is_bin_minimum("below")
    )

    # By Hoeffding's bound, a contained item falls short of this only by the miss chance.
    needed = col("needed")
    enough = needed * (1 - hidden) - sqrt(needed * log(1 / MAX_FALSE_NEGATIVE_RATE) / 2)
    return (
        signatures.join(broadcast_if_small(index), "hash")
        .filter(_is_bin_minimum("item_below"))
        .groupBy("doc_id", "item", "needed")
        .agg(count("*").alias("agreeing"))
        .filter(col("agreeing") >= enough)
        .select("doc_id", "item")
    )


def _find_matching_shingles(
    docs: DataFrame, entries: DataFrame, width: int
) -> DataFrame:
    """Each ``shingle`` of ``docs`` whose hash an item has, by id and ``version`` of the text."""
    worded = _with_words(docs).withColumn("version", xxhash64("text"))
    run = explode_outer(_shingles(width, lambda words: words))
    return (
        worded.select("doc_id", "version", run.alias("run"))
        .withColumn("hash", xxhash64("run"))
        .join(broadcast_if_small(entries.select("hash")), "hash", "semi")
        .select("doc_id", "version", _join_words(col("run")).alias("shingle"))
        .distinct()
    )


def _compute_containment(
    candidates: DataFrame, held: DataFrame, items: DataFrame
) -> DataFrame:
    """The exact ``containment`` of each candidate ``item`` in each text of its ``doc_id``.

    The shingles meet in a join on their words. So a document that holds a whole benchmark is read
    once, not once for each item, and its pairs are spread over all tasks.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    shingles = stage(
        items.select("item", size, shingle).distinct(), "benchmark-shingles"
    )
    return (
        candidates.join(shingles, "item")
        .join(held, ["doc_id", "shingle"])
        .groupBy("doc_id", "version", "item", "size")
        .agg((count("*") / col("size")).alias("containment"))
    )
