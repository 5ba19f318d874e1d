"""Task-local MinHash sketching and comparison of word shingle sets."""

import itertools
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import Ragged, hash_windows, hash_words
from tillroll.llm.chosen_paths import N_MINHASHES, ChosenPaths
from tillroll.llm.runtime import Columns

SKETCH_SCHEMA = """
    doc_id bigint, n_shingles bigint, fingerprint binary, minhashes binary,
    low_bits bigint, high_bits bigint
"""
MINHASH_BYTES = 4

_SHINGLES_PER_STEP = 512
_SHINGLES_PER_BLOCK = 500_000


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    for words in hash_words(pc.ascii_lower(texts)).rows():
        hashes = np.sort(hash_windows(words, min(shingle_size, len(words)) or 1))
        yield np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def sketch(paths: ChosenPaths, docs: pa.RecordBatch) -> Columns:
    """Compute each shingle set's size, fingerprint, MinHash signature and 1-bit MinHash sketch."""
    multipliers = (
        np.random.default_rng(paths.seed).integers(2**64, size=N_MINHASHES, dtype="u8")
        | 1
    )
    shingle_sets = list(build_shingle_sets(docs["text"], paths.shingle_words))
    minima = np.full((len(shingle_sets), N_MINHASHES), 2**64 - 1, np.uint64)
    for shingles, row in zip(shingle_sets, minima):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = shingles[start : start + _SHINGLES_PER_STEP, None] * multipliers
            np.minimum(row, permuted.min(axis=0), out=row)
    # The high bits of a minimum are near zero, so keep the low 32 bits, which identify the shingle.
    minhashes = minima.astype(np.uint32)
    bits = np.packbits(minhashes >= 2**31, axis=1).view(np.int64)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "minhashes": [row.tobytes() for row in minhashes],
        "low_bits": bits[:, 0],
        "high_bits": bits[:, 1],
    }


def screen(distance: int, leaves: pa.RecordBatch) -> Columns:
    """Compare sketches within each leaf and return candidate groups for exact verification."""
    members = leaves["members"].flatten()
    fields = np.column_stack([field.to_numpy() for field in members.flatten()])
    groups = []
    for leaf in Ragged.of_lengths(fields, leaves["members"].value_lengths()).rows():
        ids, sizes, low, high = leaf[np.argsort(leaf[:, 0])].T
        for group in _find_components(
            len(ids), _make_hamming_matcher(low, high, distance)
        ):
            groups += [
                np.unique(ids[subgroup])
                for subgroup in _split_oversized_group(group, sizes[group])
            ]
    return {"doc_ids": groups}


def confirm(paths: ChosenPaths, groups: pa.RecordBatch) -> Columns:
    """Verify groups by exact Jaccard similarity, linking matches to their component's lowest id."""
    members = groups["members"].flatten()
    shingle_sets = build_shingle_sets(members.field("text"), paths.shingle_words)
    doc_ids, root_ids = [], []
    lengths = groups["members"].value_lengths()
    for ids in Ragged.of_lengths(members.field("doc_id").to_numpy(), lengths).rows():
        non_empty = [
            (doc_id, shingles)
            for doc_id, shingles in zip(ids, shingle_sets)
            if len(shingles)
        ]
        matcher = _make_jaccard_matcher(
            [shingles for _, shingles in non_empty], paths.threshold
        )
        for component in _find_components(len(non_empty), matcher):
            root_id, *duplicate_ids = sorted(
                non_empty[member][0] for member in component
            )
            doc_ids += duplicate_ids
            root_ids += [root_id] * len(duplicate_ids)
    return {"doc_id": doc_ids, "reached": root_ids}


def _make_hamming_matcher(
    low: np.ndarray, high: np.ndarray, distance: int
) -> Callable[[int], np.ndarray]:
    """Return a function that flags sketches within Hamming ``distance`` of sketch i."""
    low, high = low.astype(np.uint64), high.astype(np.uint64)
    return (
        lambda i: np.bitwise_count(low ^ low[i]) + np.bitwise_count(high ^ high[i])
        <= distance
    )


def _make_jaccard_matcher(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> Callable[[int], np.ndarray]:
    """Return a function that flags sets whose Jaccard similarity to set i meets ``threshold``.

    All sets must be non-empty.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    unique_shingles, inverse = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes

    def find_matches(i: int) -> np.ndarray:
        in_set = np.zeros(len(unique_shingles), np.int32)
        in_set[inverse[starts[i] : starts[i] + sizes[i]]] = 1
        overlap = np.add.reduceat(in_set.take(inverse), starts, dtype=np.int32).astype(
            np.int64
        )
        return denominator * overlap >= numerator * (sizes + sizes[i] - overlap)

    return find_matches


def _find_components(
    n: int, is_adjacent: Callable[[int], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield connected components of two or more nodes by BFS, stopping once all are visited."""
    unvisited = np.ones(n, bool)
    for root in filter(unvisited.__getitem__, range(n)):
        unvisited[root] = False
        component = [root]
        for node in component:
            if not unvisited.any():
                break
            neighbours = np.flatnonzero(unvisited & is_adjacent(node))
            unvisited[neighbours] = False
            component += neighbours.tolist()
        if len(component) > 1:
            yield np.sort(component)


def _split_oversized_group(group: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return the group if it fits in one task; otherwise split it and return all block pairs."""
    if sizes.sum() <= 2 * _SHINGLES_PER_BLOCK:
        return [group]
    blocks = np.split(
        group, np.flatnonzero(np.diff(np.cumsum(sizes) // _SHINGLES_PER_BLOCK)) + 1
    )
    return [
        np.concatenate(pair)
        for pair in itertools.combinations(blocks, min(2, len(blocks)))
    ]
