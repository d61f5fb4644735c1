"""Document fingerprinting with one-permutation MinHash, using only built-in Spark functions.

Every word shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). An empty bin follows its own random probe sequence and
copies the first non-empty bin (optimal densification; Shrivastava, 2017). Only a few low bits per
bin are stored, and similarity is corrected for collisions (b-bit MinHash; Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm.corpus import sanitize_text, extract_words


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Fingerprints are comparable only if all parameters and the seed match."""

    n_bins: int = 256
    bits_per_bin: int = 8
    shingle_words: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_bins.bit_count() != 1 or self.bits_per_bin not in (
            1,
            2,
            4,
            8,
            16,
            32,
        ):
            raise ValueError("Bins and bits per bin (at most 32) must be powers of two")
        if self.n_bins * self.bits_per_bin < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs at least 64 bits, and a shingle a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bit-packed fingerprint of a text as a non-null array of bigint.

        Case and whitespace differences are ignored. A text shorter than a shingle is treated as one
        shingle, so null, empty and blank texts share a fingerprint distinct from all others.
        """
        hashes = _evaluate_once(
            extract_words(F.lower(sanitize_text(text))), self._shingle_hashes
        )
        min_hashes = _evaluate_once(F.sort_array(hashes), self._smallest_per_bin)
        return _evaluate_once(
            _evaluate_once(_evaluate_once(min_hashes, self._laid_out), self._densified),
            self._packed,
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits_per_bin))
        low_bit_mask = F.lit(low_bit_mask if self.bits_per_bin > 1 else -1).cast("long")

        def count_mismatches(acc: Column, xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, n) for n in range(self.bits_per_bin)
            )
            any_bit_set = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return acc + F.bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        xor_words = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        n_mismatches = F.aggregate(xor_words, F.lit(0), count_mismatches)
        expected_random_mismatches = self.n_bins * (1 - 0.5**self.bits_per_bin)
        return _evaluate_once(
            1 - n_mismatches / expected_random_mismatches,
            lambda s: F.when(s < 0, 0.0).otherwise(s),
        )

    def _shingle_hashes(self, tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(tokens, start + offset) for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), *shingle), 1)

        last_start = F.greatest(F.size(tokens) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin(self, value: Column) -> Column:
        """Return the bin index of a 63-bit hash, or -1 for null (the first hash's predecessor)."""
        return F.coalesce(
            F.shiftright(value, 64 - self.n_bins.bit_length()).cast("int"), F.lit(-1)
        )

    def _smallest_per_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: self._bin(h) != self._bin(F.get(sorted_hashes, i - 1)),
        )

    def _laid_out(self, min_hashes: Column) -> Column:
        """Place each minimum hash at its bin index, padding the gaps with nulls."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            gap = self._bin(value) - self._bin(F.get(min_hashes, index - 1)) - 1
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(value)
            )

        return F.flatten(F.transform(min_hashes, pad_with_nulls))

    def _densified(self, bins: Column) -> Column:
        """Fill empty bins by densification and return the low bits of every bin.

        SQL has no unbounded loop, so probes run in batches of increasing size, each evaluated only
        if earlier batches found nothing. They all miss a single non-empty bin with probability at
        most exp(-32), in which case the minimum hash is the fallback. Rehashing the value with its
        bin index keeps collisions independent between bins that copy the same value.
        """

        def probe_range(bin_index: Column, start: int, stop: int) -> Column:
            def probe(acc: Column, attempt: Column) -> Column:
                candidate_bin = F.pmod(
                    F.hash(F.lit(self.seed), bin_index, attempt), F.lit(self.n_bins)
                )
                return F.coalesce(acc, F.get(bins, candidate_bin))

            attempts = F.sequence(bin_index + start, bin_index + stop - 1)
            return F.aggregate(attempts, F.lit(None).cast("long"), probe)

        def compute_low_bits(bin_index: Column) -> Column:
            batch_bounds = [
                0,
                *(4 * 8**n for n in range(self.n_bins.bit_length() // 3 + 2)),
            ]
            batch_bounds[-1] = max(batch_bounds[-1], 32 * self.n_bins)
            probe_batches = (
                probe_range(bin_index, start, stop)
                for start, stop in pairwise(batch_bounds)
            )
            value = F.coalesce(
                F.get(bins, bin_index), *probe_batches, F.array_min(bins)
            )
            return F.xxhash64(value, bin_index).bitwiseAND((1 << self.bits_per_bin) - 1)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.n_bins - 1)), compute_low_bits
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits_per_bin
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.n_bins), F.lit(bins_per_word)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, value: F.shiftleft(acc, self.bits_per_bin).bitwiseOR(value),
            ),
        )


def fingerprint_documents(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing one. Does not shuffle."""
    return documents.withColumn("fingerprint", config.fingerprint("text"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a variable and apply ``func``, so lambdas don't recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
