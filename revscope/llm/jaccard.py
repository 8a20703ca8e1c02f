"""Jaccard threshold checks in integer arithmetic, with exact bounds to prune pairs before reading their sets."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.ragged import RaggedArray
from revscope.operators.joins import join_summary

Numeric = Column | np.ndarray


class JaccardThreshold:
    """A similarity threshold stored as ``numerator / denominator``. Predicates accept Spark columns or NumPy arrays."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity lies above 0 and at most at 1, not at {similarity}"
            )
        self.numerator, self.denominator = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_reached(
        self, n_common: Numeric, size_a: Numeric, size_b: Numeric
    ) -> Numeric:
        """Check whether sets of these sizes meet the threshold with an intersection of size ``n_common``."""
        return (
            n_common * (self.denominator + self.numerator)
            >= (size_a + size_b) * self.numerator
        )

    def tolerates(
        self, n_different: Numeric, size_a: Numeric, size_b: Numeric
    ) -> Numeric:
        """Check whether sets of these sizes meet the threshold with a symmetric difference of size ``n_different``."""
        upper_bound = (size_a + size_b) * (self.denominator - self.numerator)
        return n_different * (self.denominator + self.numerator) <= upper_bound

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set, which is also the minimum required overlap."""
        return -(-sizes * self.numerator // self.denominator)

    def largest_partner(self, sizes: np.ndarray, n_common: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares at most ``n_common`` elements."""
        return n_common * (self.denominator + self.numerator) // self.numerator - sizes


def parity_bitmaps(sets: RaggedArray, n_longs: int) -> np.ndarray:
    """Build a bitmap per set in which each element flips one bit. ``n_longs`` must be a power of two.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020).
    """
    bits = np.uint64(1) << (sets.values & 63)
    lanes = (sets.values >> 6).astype(np.uint8) & (n_longs - 1)
    return np.column_stack(
        [sets.reduce(np.bitwise_xor, bits * (lanes == lane)) for lane in range(n_longs)]
    )


def bitmap_distance(a: Column, b: Column, n_longs: int) -> Column:
    """Return the Hamming distance between two bitmaps."""
    return sum(
        F.bit_count(a[lane].bitwiseXOR(b[lane])) for lane in range(n_longs)
    ).cast("bigint")


def verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``(source, target)`` pairs whose full sets, given as ``(name, elements)``, meet the threshold."""
    for side in ("source", "target"):
        pairs = join_summary(pairs, sets.toDF(side, f"{side}_set"), side)
    n_common, size_a, size_b = (
        F.size(elements).cast("bigint")
        for elements in (
            F.array_intersect("source_set", "target_set"),
            "source_set",
            "target_set",
        )
    )
    return pairs.where(threshold.is_reached(n_common, size_a, size_b)).select(
        "source", "target"
    )
