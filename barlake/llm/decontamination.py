"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document. Their
Jaccard similarity is tiny even for a complete leak, so fixed-length signatures would miss it. Instead, items are
partitioned by size, in powers of two, and each partition gets its own search parameters:

- Items are sketched by their k smallest shingle hashes (bottom-k MinHash), where k is `GUARANTEED_HITS` plus the number
  of shingles that the partition's largest item can be missing while still meeting the containment threshold.
- A document's sketch is its hashes up to the maximum sketch value of any partition it is long enough to match.

A contained item then shares at least `GUARANTEED_HITS` values with the document's sketch, so there are no false
negatives. Candidates are verified against the actual shingles. Only column expressions and joins are used.

Benchmarks are repetitive, so items with the same words are deduplicated, and boilerplate, such as a shared instruction,
is added to a sketch only after the item-specific shingles. The guarantee holds for any k of an item's shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barlake.operators.columns import with_columns_evaluated_once, unique_column_name
from barlake.operators.joins import join_salted
from barlake.sources.scratch import Materializer, pin, workspace

GUARANTEED_HITS = 3
# A shingle that occurs in more than this many items is treated as boilerplate.
BOILERPLATE_ITEM_THRESHOLD = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_hashes: int = 2_000_000,
    shingles_per_check: int = 100_000,
) -> DataFrame:
    """Return each (`doc_id`, `text_hash`, `item_id`) whose `containment` is at least `threshold`.

    Words are lowercased runs of letters and digits. An item shorter than `shingle_words` must match as a whole phrase.
    Null texts and texts without words never match. Null ids are preserved, and duplicate rows are reported once.
    Item sketches are broadcast if they total at most `max_broadcast_hashes`; otherwise a salted shuffle join is used.
    All of a document's candidates are verified, in batches of about `shingles_per_check` shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(_document_key().alias("doc"), "text")
    with workspace(docs.sparkSession) as materialize:
        items = materialize(
            sketch_items(benchmark, shingle_words, threshold, materialize)
        )
        candidates = materialize(
            _find_candidate_pairs(texts, items, max_broadcast_hashes, materialize)
        )
        verified = materialize(
            _verify_candidates(texts, candidates, items, shingles_per_check)
        )
        item_ids = _tokenize_items(benchmark).select("item", "item_id").distinct()
        leaks = join_salted(
            verified, item_ids, ["item"], spread_by=["doc_id", "text_hash"]
        )
        return pin(
            leaks.groupBy("doc_id", "text_hash", "item_id").agg(
                F.max("containment").alias("containment")
            )
        )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id` with that id's `contaminated` flag, matched `item_ids` and maximum `containment`."""
    leaks_by_doc = leaks.groupBy(F.struct("doc_id").alias("doc")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id", F.struct("doc_id").alias("doc"))
        .join(leaks_by_doc, "doc", "left")
        .select(
            "doc_id",
            F.isnotnull("containment").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows flagged by `find_leaks`."""
    key_col = unique_column_name("doc", docs)
    contaminated_keys = leaks.select(F.struct("doc_id", "text_hash").alias(key_col))
    return (
        docs.withColumn(key_col, _document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def sketch_items(
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    materialize: Materializer = pin,
) -> DataFrame:
    """Return one `item` per distinct word sequence with its shingles, `needed` count, `partition`, `sketch` and `min_hits`."""
    items = _tokenize_items(benchmark).select("item", "words").distinct()
    items = items.withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
    items = with_columns_evaluated_once(
        items,
        shingles=F.array_distinct(_shingles()),
        hashes=F.array_distinct(_shingle_hashes()),
    )
    items = _sort_hashes_for_sketch(materialize(items.drop("words")))

    def min_overlap(n_shingles: Column) -> Column:
        return F.greatest(F.ceil(n_shingles * threshold - 1e-9), F.lit(1))

    size = F.size("shingles")
    upper_size = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("int")
    sketch = F.slice(
        "hashes",
        1,
        (upper_size - min_overlap(upper_size) + GUARANTEED_HITS).cast("int"),
    )
    return items.select(
        "item",
        "width",
        "shingles",
        min_overlap(size).alias("needed"),
        upper_size.alias("partition"),
        sketch.alias("sketch"),
        (F.size(sketch) - (size - min_overlap(size))).alias("min_hits"),
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    """Return `item_id`, `words` and the hash of the words as `item`, skipping rows without words."""
    tokenized = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    return tokenized.withColumn("item", F.xxhash64("words"))


def _sort_hashes_for_sketch(items: DataFrame) -> DataFrame:
    """Sort each item's `hashes`: item-specific hashes by value, then boilerplate hashes by ascending frequency."""
    item_hashes = items.select("item", F.explode("hashes").alias("hash"))
    frequent_hashes = (
        item_hashes.groupBy("hash")
        .count()
        .filter(F.col("count") > BOILERPLATE_ITEM_THRESHOLD)
    )
    boilerplate_by_item = (
        join_salted(item_hashes, frequent_hashes, ["hash"], spread_by=["item"])
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"].alias(
                "stock"
            )
        )
    )
    boilerplate = F.coalesce("stock", F.array())
    sorted_hashes = F.concat(
        F.sort_array(F.array_except("hashes", boilerplate)), boilerplate
    )
    return (
        items.join(boilerplate_by_item, "item", "left")
        .withColumn("hashes", sorted_hashes)
        .drop("stock")
    )


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    max_broadcast_hashes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the (`doc`, `item`) pairs whose sketches share at least `min_hits` hashes."""
    # The collect is small: one row per power of two and shingle width.
    partitions = (
        items.groupBy("width", "partition")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
            F.sum(F.size("sketch")).alias("n_hashes"),
        )
        .collect()
    )
    probes = _sketch_documents(texts, partitions)
    index = items.select("item", "min_hits", F.explode("sketch").alias("hash"))
    if sum(partition.n_hashes for partition in partitions) <= max_broadcast_hashes:
        hits = probes.join(F.broadcast(index), "hash")
    else:
        hits = join_salted(materialize(probes), index, ["hash"], spread_by=["doc"])
    hit_counts = hits.groupBy("doc", "item", "min_hits").agg(
        F.size(F.collect_set("hash")).alias("n_hits")
    )
    return hit_counts.filter(F.col("n_hits") >= F.col("min_hits")).select("doc", "item")


def _sketch_documents(texts: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Return one (`doc`, `hash`) row for each hash in a document's sketch."""
    widths = F.lit(sorted({partition.width for partition in partitions})).cast(
        "array<int>"
    )
    tokenized = with_columns_evaluated_once(texts, words=_words()).select(
        "doc", "words", F.explode(widths).alias("width")
    )
    n_shingles = F.size("words") - F.col("width") + 1
    upper_bounds = [
        F.when(
            (F.col("width") == partition.width) & (n_shingles >= partition.needed),
            partition.ceiling,
        )
        for partition in partitions
    ]
    tokenized = with_columns_evaluated_once(
        tokenized, ceiling=F.array_max(F.array(*upper_bounds).cast("array<bigint>"))
    )
    # explode_outer stops Spark from computing the hashes a second time to check whether the array is empty.
    hashes = tokenized.select(
        "doc", "ceiling", F.explode_outer(_shingle_hashes()).alias("hash")
    )
    return hashes.filter(F.col("hash") <= F.col("ceiling")).drop("ceiling")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, shingles_per_check: int
) -> DataFrame:
    """Keep candidates that meet the containment threshold, shingling a document once per batch of same-width items."""
    doc_items = join_salted(candidates, items, ["item"], spread_by=["doc"])
    running_total = F.sum(F.size("shingles")).over(
        Window.partitionBy("doc").orderBy("width", "item")
    )
    doc_items = (
        doc_items.withColumn("batch", F.floor(running_total / shingles_per_check))
        .groupBy("doc", "width", "batch")
        .agg(F.collect_list(F.struct("item", "needed", "shingles")).alias("items"))
    )
    batches = with_columns_evaluated_once(
        texts.join(candidates, "doc", "left_semi").join(doc_items, "doc"),
        words=_words(),
    )
    batches = with_columns_evaluated_once(
        batches, present=F.array_intersect(_shingles(), F.flatten("items.shingles"))
    )
    pairs = batches.select("doc.*", "present", F.inline("items"))
    pairs = with_columns_evaluated_once(
        pairs, n_shared=F.size(F.array_intersect("present", "shingles"))
    )
    containment = (F.col("n_shared") / F.size("shingles")).alias("containment")
    return pairs.filter(F.col("n_shared") >= F.col("needed")).select(
        "doc_id", "text_hash", "item", containment
    )


def _document_key() -> Column:
    """Build a join key that distinguishes rows with a duplicate or null doc_id. Null struct fields match in joins."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)


def _map_word_windows(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each sliding window of `width` consecutive `words`. Return null if there are too few words."""
    n_windows = F.size("words") - F.col("width") + 1
    starts = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows))
    return F.transform(
        starts, lambda start: func(F.slice("words", start, F.col("width")))
    )


def _shingles() -> Column:
    return _map_word_windows(lambda words: F.array_join(words, " "))


def _shingle_hashes() -> Column:
    return _map_word_windows(F.xxhash64)
