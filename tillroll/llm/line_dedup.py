"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao, Wang, Lin and Yu, WWW 2008) using only built-in Spark functions. With each
line's tokens sorted by ascending frequency, two similar lines must share a prefix token, so only
prefix tokens are used as join keys. Candidate pairs are pruned by length, positional and bitmap
filters (Sandes, Teodoro and Melo, 2017), then verified against the actual words.

One earlier match is enough to remove a line. Each line is therefore first compared with the earliest
line for each of its prefix tokens, which resolves large clusters without enumerating all pairs.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    isnull,
    lit,
    log2,
    lower,
    map_from_entries,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.llm.runtime import workspace
from tillroll.operators.combine import union_by_name
from tillroll.operators.joins import (
    HotKeys,
    lookup,
    shuffle_partitions,
    repartition_for_fanout,
)
from tillroll.session import overridden

_LINE_KEY = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_SIGNATURE_COLUMNS = ["size", "bitmap", "half_bitmap"]
_POSTING_COLUMNS = [*_LINE_KEY, *_SIGNATURE_COLUMNS, "position"]
# Words ranked per group; must be a power of two. At 16, the generated code is too large for the JVM
# to compile.
_GROUP_SIZE = 8
# Size the first-level aggregate hash map for a million counters, so each word needs only one lookup.
_LARGE_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}
# Rare tokens and bitmaps have high cardinality, so dictionary encoding is wasted work.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class _JaccardThreshold:
    """A Jaccard threshold stored as the integer ratio ``least / whole`` for exact comparisons."""

    least: int
    whole: int

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        # The products stay below 2 ** 53, so doubles are exact and need no overflow check.
        return overlap * float(self.whole + self.least) >= total_size * float(
            self.least
        )

    def prefix_length(self, size: Column) -> Column:
        return (
            floor(size.cast("long") * (self.whole - self.least) / self.whole).cast(
                "int"
            )
            + 1
        )

    def possible(self) -> Column:
        """Build the length, positional and bitmap filters for a pair of postings.

        Similar lines always pass on their rarest shared token.
        """
        size = col("size")
        other_size = col("other_size")
        total_size = size.cast("double") + other_size
        max_overlap = F.least(
            size - col("position"), other_size - col("other_position")
        )
        # A token present in only one of the lines flips at most one bit.
        bitmap_diff = expr("bitmap ^ other_bitmap")
        half_diff = expr("half_bitmap ^ other_half_bitmap")
        hamming_distance = bit_count(half_diff) + bit_count(
            bitmap_diff.bitwiseXOR(half_diff)
        )
        return (
            self.reached(total_size - bit_count(bitmap_diff), total_size * 2)
            & self.reached(F.least(size, other_size), total_size)
            & self.reached(max_overlap, total_size)
            & self.reached(total_size - zeroifnull(hamming_distance), total_size * 2)
        )


def remove_repeated_lines(
    docs: DataFrame, threshold: Fraction = Fraction(4, 5), rarity_bits: int = 19
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``.

    Each line is treated as a set of lowercase words, split on spaces, tabs and carriage returns. A
    line is removed if its Jaccard similarity with any earlier line, retained or not, meets the
    threshold. Lines are ordered by ``doc_id``, then position. Words are ranked by frequency using
    ``2 ** rarity_bits`` hash buckets; this affects performance but never the result.

    Blank lines are preserved, and null text stays null with zero lines. Rows with a null id are left
    unchanged. Rows with the same id are treated as copies of one document and retain the same lines.
    Other columns pass through, but existing ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**4).as_integer_ratio()
    )
    with workspace(docs.sparkSession) as materialize:
        distinct_lines = _deduplicate_exact_lines(
            docs.filter(all_not_null("doc_id", "text"))
        )
        with overridden(docs.sparkSession, _LARGE_HASH_MAP_CONF):
            signatures = materialize(
                _build_line_signatures(distinct_lines, jaccard, 2**rarity_bits),
                _NO_DICTIONARY_OPTIONS,
            )
        regular_postings, hot_postings = _find_candidate_postings(signatures, jaccard)
        postings = stage(_pair_with_earliest(regular_postings, hot_postings, jaccard))
        distinct_bitmaps = stage(_build_line_bitmaps(signatures))

    # Shuffle the documents once for both candidate verification and text reconstruction. Wrapping
    # each row in an array stops Spark from pruning its columns differently for the two consumers.
    doc_rows = _shared(
        repartition_for_fanout(
            docs.select("doc_id", array(struct("*")).alias("row")), "doc_id"
        )
    )
    doc_rows = doc_rows.withColumn("row", element_at("row", 1))
    duplicates = _find_near_duplicate_lines(
        postings, _fetch_lines(doc_rows, postings), jaccard
    )
    # Every near-duplicate line already has its bit set in distinct_bitmaps, so XOR clears it.
    retained_bitmaps = (
        repartition_for_fanout(
            union_by_name([distinct_bitmaps, _build_line_bitmaps(duplicates)]), "doc_id"
        )
        .groupBy("doc_id", "block")
        .agg(bit_xor("bits").alias("bits"))
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list(struct("block", "bits"))).alias("kept"))
    )
    return _rebuild_texts(doc_rows, retained_bitmaps)


def _deduplicate_exact_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each line, with the ``hashes`` of its distinct words.

    The output is partitioned by a 128-bit digest, so grouping by it again needs no shuffle.
    """
    lines = posexplode(split(_normalize_text(col("text")), "\n")).alias(
        "line_no", "line"
    )
    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    return (
        texts.select("doc_id", lines)
        .select(*_LINE_KEY, array_remove(hashes, xxhash64(lit(""))).alias("hashes"))
        .groupBy(
            [xxhash64(lit(name), "hashes").alias(name) for name in _DIGEST_COLUMNS]
        )
        .agg(F.min(struct(*_LINE_KEY, "hashes")).alias("earliest"))
        .select(*_DIGEST_COLUMNS, "earliest.*")
    )


def _build_line_signatures(
    lines: DataFrame, jaccard: _JaccardThreshold, n_buckets: int
) -> DataFrame:
    """Compute each line's size, bitmaps and token ``prefix``, ordered by ascending frequency.

    Spark interprets higher-order array functions. Unrolling the expressions over fixed-size groups
    of words lets it use code generation instead.
    """
    frequency_levels = _compute_frequency_levels(lines, n_buckets).scalar()
    size = col("size")
    starts = explode(sequence(lit(0), greatest(size - 1, lit(0)), lit(_GROUP_SIZE)))
    words = {
        f"word_{i}": get("hashes", col("start").bitwiseOR(i))
        for i in range(_GROUP_SIZE)
    }

    def to_ranked_token(word: Column) -> Column:
        level = get(frequency_levels, word.bitwiseAND(n_buckets - 1).cast("int"))
        token = shiftleft(level.cast("long"), 56).bitwiseOR(shiftrightunsigned(word, 8))
        # Padding in a line's last group sorts after every token, so it never appears in a prefix.
        return coalesce(token, lit(2**63 - 1))

    def build_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
        masks = [
            call_function("shiftleft", bit_fn(word), word.bitwiseAND(63).cast("int"))
            for word in map(col, words)
        ]
        return functools.reduce(Column.bitwiseXOR, map(zeroifnull, masks))

    groups = (
        lines.withColumn("size", F.size("hashes"))
        .withColumn("start", starts)
        .withColumns(words)
        .select(
            *_DIGEST_COLUMNS,
            *_LINE_KEY,
            "size",
            array([to_ranked_token(col(word)) for word in words]).alias("tokens"),
            build_bitmap(lambda word: lit(1).cast("long")).alias("bitmap"),
            build_bitmap(lambda word: shiftright(word, 6).bitwiseAND(1)).alias(
                "half_bitmap"
            ),
        )
    )
    tokens = sort_array(flatten(collect_list("tokens")))
    return (
        groups.groupBy(*_DIGEST_COLUMNS, *_LINE_KEY, "size")
        .agg(
            bit_xor("bitmap").alias("bitmap"),
            # One 64-bit bitmap filters long lines poorly, so add a second over half their tokens.
            when(size > 64, bit_xor("half_bitmap")).alias("half_bitmap"),
            F.slice(tokens, 1, F.least(size, jaccard.prefix_length(size))).alias(
                "prefix"
            ),
        )
        .drop(*_DIGEST_COLUMNS)
    )


def _compute_frequency_levels(lines: DataFrame, n_buckets: int) -> DataFrame:
    """Return a single array of log-scaled line frequencies, one byte per word hash bucket."""
    # Every task emits counts for most buckets, so fewer, larger tasks shuffle less data.
    n_tasks = max(1, shuffle_partitions(lines) // 4)
    all_buckets = lines.sparkSession.range(n_buckets, numPartitions=1).select(
        array("id")
    )
    hashes = lines.select("hashes").union(all_buckets).coalesce(n_tasks)
    words = hashes.select(explode_outer("hashes").alias("id"))
    counts = words.groupBy(col("id").bitwiseAND(n_buckets - 1).alias("bucket")).count()
    entries = sort_array(collect_list(col("bucket") * 128 + floor(2 * log2("count"))))
    return counts.agg(transform(entries, lambda entry: (entry % 128).cast("tinyint")))


def _find_candidate_postings(
    signatures: DataFrame, jaccard: _JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return one posting per line and prefix ``token`` for which another line passes the filters.

    Postings for regular and hot tokens are returned separately; the latter are unfiltered.
    """
    postings = signatures.select(
        *_LINE_KEY, *_SIGNATURE_COLUMNS, posexplode("prefix").alias("position", "token")
    )
    tagged = HotKeys(postings, "token").with_lanes(postings, "token")
    # Keep all postings for hot tokens, so no single task has to search a skewed key.
    hot, regular = (
        tagged.filter(cond).drop("_lanes") for cond in ("_lanes > 1", "_lanes = 1")
    )
    # About half of the prefix is enough when matching against a line of equal or greater length.
    is_indexed = jaccard.reached(expr("size - position"), 2 * col("size"))
    indexed, unindexed = (
        repartition_for_fanout(regular.filter(cond), "token")
        for cond in (is_indexed, ~is_indexed)
    )
    combined = _shared(indexed.union(unindexed))
    indexed = _shared(indexed)
    unindexed = _shared(unindexed)

    def filter_with_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        right = _add_other_prefix(right).withColumnRenamed("token", "other_token")
        is_different_line = expr("doc_id != other_doc_id OR line_no != other_line_no")
        join_conditions = [
            expr("token = other_token"),
            jaccard.possible(),
            is_different_line,
        ]
        return left.join(right, join_conditions, "left_semi")

    matched = _shared(
        repartition_for_fanout(
            filter_with_candidates(indexed, combined.hint("merge")), *_LINE_KEY
        )
    )
    # Any pair that passes the filters has at least one indexed posting, which was matched above.
    return (
        union_by_name(
            [matched, filter_with_candidates(unindexed, matched.hint("shuffle_hash"))]
        ),
        hot,
    )


def _pair_with_earliest(
    regular_postings: DataFrame, hot_postings: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Add each token's earliest line as ``candidate``, or null if the pair fails the filters.

    ``n_earlier`` is an upper bound on the number of earlier postings for the same token.
    """
    posting = struct(*[col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS])
    window = (
        Window.partitionBy("token")
        .orderBy(_LINE_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    regular_postings = regular_postings.withColumns(
        {
            "earliest": first(posting).over(window),
            "n_earlier": count("*").over(window) - 1,
        }
    )
    hot_tokens = hot_postings.groupBy("token").agg(
        F.min(posting).alias("earliest"), count("*").alias("n_earlier")
    )
    candidate = when(_is_candidate(jaccard), _candidate_struct()).alias("candidate")
    return (
        regular_postings.unionByName(hot_postings.join(broadcast(hot_tokens), "token"))
        .select("*", "earliest.*")
        .select(*_POSTING_COLUMNS, "token", "n_earlier", candidate)
    )


def _fetch_lines(doc_rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Fetch the text of each ``line`` that has a posting."""
    line_numbers = postings.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )
    lines = (
        doc_rows.join(line_numbers.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "wanted", split("row.text", "\n").alias("lines"))
        .select("doc_id", "lines", explode("wanted").alias("line_no"))
        .select(*_LINE_KEY, get("lines", "line_no").alias("line"))
    )
    return _shared(repartition_for_fanout(lines, *_LINE_KEY))


def _find_near_duplicate_lines(
    postings: DataFrame, lines: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the distinct keys of lines that are near-duplicates of an earlier line."""
    initial_matches = _verify_candidates(
        postings.filter(all_not_null("candidate")), lines, jaccard
    )
    # All pairs involving a token's earliest line have already been checked.
    earlier, later = (
        postings.filter(col("n_earlier") > n).select(*_POSTING_COLUMNS, "token")
        for n in (0, 1)
    )
    unmatched = later.join(initial_matches, _LINE_KEY, "left_anti")
    pairs = lookup(_add_other_prefix(earlier), unmatched, "token").filter(
        _is_candidate(jaccard)
    )
    remaining_matches = _verify_candidates(
        pairs.withColumn("candidate", _candidate_struct()), lines, jaccard
    )
    return union_by_name([initial_matches, remaining_matches])


def _is_candidate(jaccard: _JaccardThreshold) -> Column:
    is_later = expr(
        "doc_id > other_doc_id OR doc_id = other_doc_id AND line_no > other_line_no"
    )
    return jaccard.possible() & is_later


def _candidate_struct() -> Column:
    return expr("struct(other_doc_id, other_line_no, size + other_size AS sizes)")


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return the keys of lines that meet the threshold with at least one paired ``candidate``."""
    other_key = expr("struct(other_doc_id, other_line_no) AS other")
    candidates = pairs.select(*_LINE_KEY, "candidate.*")
    union_size = F.size(array_distinct(_words(concat_ws(" ", "line", "other_line"))))
    return (
        repartition_for_fanout(candidates, *_LINE_KEY)
        .distinct()
        .select(*_LINE_KEY, other_key, "sizes")
        .join(lines, _LINE_KEY)
        # One line can be the candidate for an entire cluster. A separate join key gives this join
        # its own shuffle, which lets Spark split the skewed partitions.
        .join(_add_other_prefix(lines).select(other_key, "other_line"), "other")
        .groupBy(_LINE_KEY)
        .agg(
            bool_or(jaccard.reached(col("sizes") - union_size, col("sizes"))).alias(
                "matched"
            )
        )
        .filter("matched")
        .select(_LINE_KEY)
    )


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Encode line numbers as one ``bits`` bitmap per document and ``block`` of 64 lines."""
    blocks = lines.groupBy("doc_id", shiftright("line_no", 6).alias("block"))
    return blocks.agg(expr("bit_or(shiftleft(1L, line_no % 64)) AS bits"))


def _rebuild_texts(doc_rows: DataFrame, retained_bitmaps: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines set in ``retained_bitmaps``."""

    def should_keep(line: Column, line_no: Column) -> Column:
        bit = getbit(col("kept")[shiftright(line_no, 6)], line_no % 64)
        return (bit == 1) | _is_blank(line) | isnull("doc_id")

    n_lines = zeroifnull(array_size("lines")).cast("bigint")
    row = (
        col("row")
        .withField("text", array_join("staying", "\n"))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - zeroifnull(array_size("staying")))
    )
    return (
        doc_rows.join(retained_bitmaps.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("staying", F.filter("lines", should_keep))
        .select(row.alias("row"))
        .select("row.*")
    )


def _normalize_text(text: Column) -> Column:
    normalized = replace(replace(text, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    # contains() is several times faster than a replace() with no matches.
    return lower(
        when(text.contains("\t") | text.contains("\r"), normalized).otherwise(text)
    )


def _words(line: Column) -> Column:
    return array_remove(split(_normalize_text(line), " "), "")


def _is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t\r]*\z")


def _shared(shuffled: DataFrame) -> DataFrame:
    """Block predicate pushdown so that all consumers reuse one shuffle.

    Otherwise Spark pushes each consumer's filters below the shuffle and runs it once per consumer.
    It cannot push them past a nondeterministic filter on the partition id.
    """
    return shuffled.filter(spark_partition_id() >= 0)


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *[name if name == "token" else f"other_{name}" for name in df.columns]
    )
