"""Finding benchmark passages in documents with spaced seeds, in built-in functions only.

A seed is the hash of the words under a mask such as ``1100111``, whose zeros ignore positions. A
substituted word destroys every plain n-gram around it, but not a seed that skips it. The masks are
a lossless family (Kucherov, Noé and Roytberg, 2005): wherever the allowed substitutions fall in a
window, some seed avoids them all. Each hit is then verified on the words around it.

Texts are never shuffled. The benchmark's seeds are counted and go to them in bounded blocks.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    broadcast,
    col,
    collect_set,
    get,
    greatest,
    ifnull,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.cluster.scratch import stage
from tillroll.functions.nulls import all_not_null
from tillroll.llm.runtime import workspace
from tillroll.operators.combine import union_by_name


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    A shorter benchmark item must appear whole, with as many substitutions as the masks are sure to
    bridge at its length. One of fewer than ``min_words`` is no evidence of a leak, and is ignored.
    """

    masks: tuple[str, ...] = ("111101", "1100111", "110001011")
    window: int = 13
    substitutions: int = 3
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.min_words <= self.window <= 32:
            raise ValueError("need 0 <= substitutions < min_words <= window <= 32")
        if not self.finds(self.window, self.substitutions) or not self.finds(
            self.min_words, 0
        ):
            raise ValueError(f"the masks {self.masks} would miss some overlaps")

    @property
    def offsets(self) -> range:
        """The positions, from a seed's first word, that can share a window with the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)

    def finds(self, length: int, substitutions: int) -> bool:
        """Whether some seed survives wherever that many of ``length`` words are substituted."""
        seeds = [
            int(m, 2) << shift
            for m in self.masks
            for shift in range(length - len(m) + 1)
        ]
        damages = itertools.combinations(
            [1 << word for word in range(length)], substitutions
        )
        return all(any(not seed & sum(damage) for seed in seeds) for damage in damages)

    def required_matches(self, length: int) -> int:
        """How many of an overlap's ``length`` words must be equal."""
        return length - max(
            k for k in range(self.substitutions + 1) if self.finds(length, k)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    seeds_per_pass: int = 500_000,
) -> DataFrame:
    """``doc_id``, ``contaminated``, ``item_ids`` and ``best_match`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in any case.
    ``best_match`` is the most equal words in an overlap, or 0. Of items that share a passage the
    first is named. A block of ``seeds_per_pass`` benchmark seeds takes about 250 bytes each and one
    pass over the documents.

    Null, empty and short texts are clean. Items without an id count, but are not named. Documents
    without an id are left out, and rows that share an id each get the verdict on all their texts.
    """
    texts = docs.filter(all_not_null("doc_id")).select("doc_id", "text")
    with workspace(docs.sparkSession) as hold:
        probes = hold(_build_benchmark_seeds(benchmark, seeds))
        n_passes = max(1, math.ceil(probes.count() / seeds_per_pass))
        block = pmod(xxhash64("seed", "context"), lit(n_passes))
        blocks = [probes.filter(block == number) for number in range(n_passes)]
        leaks = stage(
            union_by_name(hold(_find_overlaps(texts, some, seeds)) for some in blocks)
            .groupBy("doc_id")
            .agg(
                collect_set("item_id").alias("item_ids"),
                F.max("matches").alias("matches"),
            )
        )
    return texts.join(leaks, "doc_id", "left").select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        sort_array(ifnull("item_ids", array())).alias("item_ids"),
        zeroifnull("matches").cast("bigint").alias("best_match"),
    )


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Each ``seed`` with the words around it and the matches ``required`` among those."""
    lengths = range(seeds.min_words, seeds.window + 1)
    length = least(size("words"), lit(seeds.window))
    required = get(
        lit(list(map(seeds.required_matches, lengths))), length - seeds.min_words
    )
    span = get(lit(list(map(len, seeds.masks))), "mask")
    context = array(*map(_word_at, seeds.offsets))
    return (
        _explode_seeds(benchmark, "item_id", seeds)
        .filter((length >= seeds.min_words) & (col("position") + span <= size("words")))
        .groupBy("seed", context.alias("context"), required.alias("required"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _find_overlaps(
    texts: DataFrame, probes: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """The documents and items that overlap, with the most ``matches`` in any of their windows."""
    equal_bits = [
        when(_word_at(offset) == get("context", bit), 1 << bit).otherwise(0)
        for bit, offset in enumerate(seeds.offsets)
    ]
    windows = [
        (2**seeds.window - 1) << start for start in range(1 - seeds.offsets.start)
    ]
    matches = [bit_count(col("equal").bitwiseAND(window)) for window in windows]
    return (
        _explode_seeds(texts, "doc_id", seeds)
        .join(broadcast(probes), "seed")
        .withColumn("equal", sum(equal_bits, lit(0).cast("bigint")))
        .groupBy("doc_id", "item_id", "required")
        .agg(F.max(greatest(lit(0), *matches)).alias("matches"))
        .filter(col("matches") >= col("required"))
    )


def _explode_seeds(texts: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """A row with the ``seed`` of every ``mask`` at every ``position`` of the hashed ``words``."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes = [
        xxhash64(
            lit(number), *[_word_at(i) for i, bit in enumerate(mask) if bit == "1"]
        )
        for number, mask in enumerate(seeds.masks)
    ]
    return (
        texts.select(key, transform(words, lambda word: xxhash64(word)).alias("words"))
        # An inner explode would add a filter that splits every text a second time.
        .select(
            key, "words", posexplode_outer("words").alias("position", "word")
        ).select(
            key, "words", "position", posexplode(array(*hashes)).alias("mask", "seed")
        )
    )


def _word_at(offset: int) -> Column:
    """Null beyond either end of the text, which equals nothing."""
    return get("words", col("position") + offset)
