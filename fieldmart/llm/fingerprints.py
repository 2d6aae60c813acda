"""Document fingerprinting with polynomial prefix hashes.

Prefix hashes support constant-time substring comparison and longest common extension (LCE) queries
by binary search. See Karp and Rabin, "Efficient Randomized Pattern-Matching Algorithms" (1987).
Positions and lengths are measured in code points.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from fieldmart.functions.exact import array_literal
from fieldmart.llm.batches import Batches, BatchResults, with_computed_columns
from fieldmart.llm.corpus import sanitize_text, unique_column_name
from fieldmart.runtime import get_shuffle_partitions

# The three largest primes below 2**32, each with an arbitrary base. The combined 96-bit hash
# resists accidental collisions but is not cryptographically secure.
_PRIMES = (4294967291, 4294967279, 4294967231)
_BASES = (1664525123, 2246822519, 3266489917)

_RANGES_PER_PARTITION = 16
_MIN_ID_SENTINEL = -(2**63)


class PrefixHasher:
    """Computes prefix hashes, caching the powers of each base across texts."""

    def __init__(self) -> None:
        self._primes = np.array(_PRIMES, np.uint64)[:, None]
        self._powers = np.ones_like(self._primes)

    def __call__(self, text: str) -> PrefixHashes:
        while (num_cached := self._powers.shape[1]) <= len(text):
            multipliers = np.array(
                [[pow(b, num_cached, p)] for b, p in zip(_BASES, _PRIMES)], np.uint64
            )
            self._powers = np.hstack(
                [self._powers, self._powers * multipliers % self._primes]
            )
        coefficients = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        sums = np.zeros((len(_PRIMES), len(text) + 1), np.uint64)
        np.multiply(self._powers[:, : len(text)], coefficients, out=sums[:, 1:])
        sums %= self._primes
        return PrefixHashes(np.cumsum(sums, axis=1, out=sums), self._powers)


class PrefixHashes:
    """Prefix sums of a text's code points, weighted by increasing powers of each base."""

    def __init__(self, sums: np.ndarray, powers: np.ndarray) -> None:
        self._sums, self._powers = sums, powers

    def __len__(self) -> int:
        return self._sums.shape[1] - 1

    def digest(self) -> str:
        """Return the text length and full-text hashes as a 32-character hex string."""
        hashes = (
            total % prime for total, prime in zip(self._sums[:, -1].tolist(), _PRIMES)
        )
        return "".join(f"{value:08x}" for value in (len(self), *hashes))

    def same_span(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Check whether two spans are equal, scaling each sum by the other's starting power."""
        for prime_idx, prime in enumerate(_PRIMES):
            self_hash = self._span_sum(prime_idx, start, length) * other._powers.item(
                prime_idx, other_start
            )
            other_hash = other._span_sum(
                prime_idx, other_start, length
            ) * self._powers.item(prime_idx, start)
            if (self_hash - other_hash) % prime:
                return False
        return True

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Return the length of the longest common extension from the given start positions."""
        max_length = min(len(self) - start, len(other) - other_start)
        return _longest_match_length(
            max_length, lambda n: self.same_span(start, other, other_start, n)
        )

    def extension_back(self, stop: int, other: PrefixHashes, other_stop: int) -> int:
        """Return the length of the longest common suffix ending at the given stop positions."""
        max_length = min(stop, other_stop)
        return _longest_match_length(
            max_length, lambda n: self.same_span(stop - n, other, other_stop - n, n)
        )

    def likeness(self, other: PrefixHashes) -> float:
        """Return the fraction of the longer text covered by the common prefix and suffix."""
        common_len = self.extension(0, other, 0) + self.extension_back(
            len(self), other, len(other)
        )
        shorter_len, longer_len = sorted([len(self), len(other)])
        return min(common_len, shorter_len) / longer_len if longer_len else 1.0

    def _span_sum(self, prime_idx: int, start: int, length: int) -> int:
        return self._sums.item(prime_idx, start + length) - self._sums.item(
            prime_idx, start
        )


def _longest_match_length(max_length: int, is_match: Callable[[int], bool]) -> int:
    return bisect_left(
        range(1, max_length + 1), True, key=lambda length: not is_match(length)
    )


def fingerprint_documents(docs: DataFrame, **versions: Column) -> DataFrame:
    """Add a ``fingerprint`` column and compare ``text`` with other text columns in the same row.

    Each entry in ``versions`` adds ``<name>_fingerprint`` and ``near_<name>``, a similarity score
    in [0, 1]: the fraction of the longer text covered by the common prefix and suffix. Identical
    texts have the same fingerprint and a similarity of 1. Null text is treated as empty.
    """
    version_names = list(versions)

    def hash_prefixes(batches: Batches) -> BatchResults:
        hasher = PrefixHasher()
        for batch in batches:
            rows = []
            for texts in zip(*(column.to_pylist() for column in batch.columns)):
                text_hashes, *version_hashes = map(hasher, texts)
                digests = [hashes.digest() for hashes in (text_hashes, *version_hashes)]
                rows.append(
                    digests + [text_hashes.likeness(other) for other in version_hashes]
                )
            yield dict(zip(column_types, zip(*rows)))

    column_types = {"fingerprint": "string"}
    column_types |= {f"{name}_fingerprint": "string" for name in version_names}
    column_types |= {f"near_{name}": "double" for name in version_names}
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    version_cols = {
        f"version{n}": sanitize_text(text) for n, text in enumerate(versions.values())
    }
    return with_computed_columns(
        docs, hash_prefixes, schema, text=sanitize_text(), **version_cols
    )


def with_common_extensions(
    docs: DataFrame, other: Column, position_pairs: Column
) -> DataFrame:
    """Add ``extensions``, the LCE length of ``text`` and ``other`` at each pair of positions.

    ``position_pairs`` is an array of structs with two zero-based positions, one per text. Two spans
    are equal if the LCE from their starts is at least their length. Null or out-of-bounds positions
    yield 0, and a null array is treated as empty.
    """

    def compute_extensions(batches: Batches) -> BatchResults:
        hasher = PrefixHasher()
        for batch in batches:
            extensions = []
            for row in batch.to_pylist():
                left, right = hasher(row["text"]), hasher(row["other"])
                extensions.append(
                    [
                        _extension_length(left, right, pair)
                        for pair in row["places"] or ()
                    ]
                )
            yield {"extensions": extensions}

    inputs = {
        "text": sanitize_text(),
        "other": sanitize_text(other),
        "places": position_pairs,
    }
    return with_computed_columns(
        docs, compute_extensions, "extensions array<long>", **inputs
    )


def _extension_length(
    left: PrefixHashes, right: PrefixHashes, position_pair: dict | None
) -> int:
    if (
        position_pair is None
        or None in position_pair.values()
        or min(position_pair.values()) < 0
    ):
        return 0
    start, other_start = position_pair.values()
    return left.extension(start, right, other_start)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the next document's text in descending id order, wrapping at the end.

    Null ids sort last, and ties are broken by descending text. The texts are shuffled once,
    partitioned by id range. Each range's upper boundary row is replicated to the next range so
    that ``lag`` works across range boundaries.
    """
    key = coalesce(col("doc_id").cast("long"), lit(_MIN_ID_SENTINEL))
    upper_bounds = _range_upper_bounds(docs.select(key.alias("key")))
    bounds_array = array_literal(upper_bounds, "long")
    search_steps = [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))]
    range_id = aggregate(
        array_literal(search_steps, "int"),
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) < key, low + step
        ).otherwise(low),
    )

    def assign_ranges(range_id: Column) -> Column:
        primary = struct(range_id.alias("range"), lit(True).alias("own"))
        replica = struct(
            ((range_id + 1) % len(upper_bounds)).alias("range"), lit(False).alias("own")
        )
        return when(
            get(bounds_array, range_id) == key, array(primary, replica)
        ).otherwise(array(primary))

    temp_col = unique_column_name(docs)
    assignment = col(temp_col)
    assigned_df = docs.withColumn(temp_col, range_id).withColumn(
        temp_col, explode(assign_ranges(assignment))
    )
    window_spec = Window.partitionBy(assignment["range"]).orderBy(
        assignment["own"], key, "text"
    )
    lagged_df = assigned_df.withColumn("next_text", lag("text").over(window_spec))
    return lagged_df.filter(assignment["own"]).drop(temp_col)


def _range_upper_bounds(keys_df: DataFrame) -> list[int]:
    """Return sorted range bounds: the max id plus a sample sized by the shuffle partition count."""
    row_count, max_key = keys_df.select(
        count("*"), coalesce(F.max("key"), lit(0))
    ).first()
    stride = (
        row_count
        // (_RANGES_PER_PARTITION * get_shuffle_partitions(keys_df.sparkSession))
        + 1
    )
    sampled_rows = keys_df.filter(xxhash64("key") % stride == 0).distinct().collect()
    return sorted({max_key, *(row.key for row in sampled_rows)})
