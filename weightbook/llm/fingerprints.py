"""Compact fingerprints for estimating text similarity, built from native column expressions.

Implements one-permutation MinHash (Li et al., 2012) with optimal densification (Shrivastava, 2017), keeping only
the lowest bits of each value (Li and König, 2010). Requires no Python on executors and no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightbook.llm.columns import evaluate_once, extract_words

# Number of bins probed for each empty bin before densification falls back to ranking the non-empty bins.
PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from a text's distinct shingles of ``shingle_words`` words.

    Words are matched exactly, ignoring the type and amount of whitespace. A text with fewer words, including a null
    or empty one, is treated as a single shingle. All null and empty texts share the same fingerprint. Long texts
    are not truncated.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bins < 64
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64 up, and bits one of 1, 2, 4, 8 and 16."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of ``text``, packed into an array of 64-bit integers."""
        minima = evaluate_once(self._sorted_hashes(text), self._first_of_each_bin)
        return evaluate_once(evaluate_once(minima, self._densified), self._packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        Corrects for the bias from truncated hashes, which collide by chance with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        n_mismatches = F.aggregate(
            F.zip_with(first, second, count_mismatches),
            F.lit(0),
            lambda acc, n: acc + n,
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return evaluate_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    @property
    def _value_bits(self) -> int:
        """Number of hash bits remaining after the high bits that select the bin."""
        return 65 - self.bins.bit_length()

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._value_bits)

    def _sorted_hashes(self, text: Column | str) -> Column:
        """Return the sorted shingle hashes, with each bin's maximum value added as a sentinel to detect empty bins."""

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            offsets = range(self.shingle_words)
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    *(F.get(words, start + offset) for offset in offsets)
                ),
            )

        width = 1 << self._value_bits
        sentinels = F.expr(
            f"array({', '.join(f'{bin_max}L' for bin_max in range(width - 1 - 2**63, 2**63, width))})"
        )
        return F.sort_array(
            F.concat(evaluate_once(extract_words(text), hash_shingles), sentinels)
        )

    def _first_of_each_bin(self, hashes: Column) -> Column:
        """Return each bin's minimum from the sorted ``hashes``, in bin order, with null for empty bins."""
        sentinel = (1 << self._value_bits) - 1
        minima = F.filter(
            hashes,
            lambda value, i: ~self._bin(value).eqNullSafe(
                self._bin(F.get(hashes, i - 1))
            ),
        )
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(sentinel) != sentinel, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudo-random probe sequence.

        Probing is slow for sparse texts. Since it amounts to choosing a non-empty bin uniformly and consistently
        across texts, it falls back to ranking the non-empty bins by hash after `PROBES` misses. The copied value is
        rehashed with its destination bin so that chance collisions are independent for bins with the same source.
        """

        def fill_empty_bin(non_empty: Column, bin_index: Column) -> Column:
            probes = (
                F.xxhash64(bin_index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(PROBES)
            )
            ranked = F.transform(
                non_empty,
                lambda value: F.struct(
                    F.xxhash64(bin_index, self._bin(value)).alias("rank"),
                    value.alias("value"),
                ),
            )
            source = F.coalesce(
                *(F.get(minima, probe.cast("int")) for probe in probes),
                F.array_min(ranked)["value"],
            )
            return F.xxhash64(source, bin_index)

        return evaluate_once(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_empty: F.transform(
                minima, lambda value, i: F.coalesce(value, fill_empty_bin(non_empty, i))
            ),
        )

    def _packed(self, values: Column) -> Column:
        values_per_long = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(values_per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, values_per_long),
                F.lit(0).cast("bigint"),
                append_bits,
            ),
        )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))
