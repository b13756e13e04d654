"""Column expressions that compute SimHash fingerprints from cumulative weighted bit counts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    lit,
    shiftright,
    transform,
    when,
)

from offermill.functions.arrays import index_range, let

BITS = 64


@dataclass(frozen=True)
class Ballot:
    """Accumulates, for each of the 64 bit positions, the weight of the hashes with that bit set.

    The state is an array of longs that each pack several ``counter_bits``-wide counters, so one
    addition updates them all. Element ``i`` counts bits ``i``, ``i + counter_bits`` and so on, and
    the last element holds the total weight. The counter width does not affect the fingerprint.
    """

    counter_bits: int = 32

    @classmethod
    def holding(cls, total_weight: int) -> "Ballot":
        """Return the accumulator with the narrowest counters that can hold ``total_weight``."""
        for accumulator in (cls(16), cls(32)):
            if total_weight < 1 << accumulator._carry_bit:
                return accumulator
        raise ValueError(
            f"a total weight of {total_weight} is too much for one fingerprint"
        )

    def empty(self) -> Column:
        """Return the initial state, with all counters at zero."""
        return array_repeat(lit(0).cast("bigint"), self.counter_bits + 1)

    def vote(self, state: Column, hash_value: Column, weight: Column) -> Column:
        """Return the state after adding one weighted hash."""

        def update_counters(counters: Column, i: Column) -> Column:
            bits = call_function("shiftrightunsigned", hash_value, i).bitwiseAND(
                self._ones
            )
            return counters + weight * when(i < self.counter_bits, bits).otherwise(1)

        return transform(state, update_counters)

    def fingerprint(self, state: Column, start_state: Column) -> Column:
        """Return the SimHash of the hashes added since ``start_state``, by weighted majority."""
        half_weight = shiftright(
            state[self.counter_bits] - start_state[self.counter_bits], 1
        )

        def collect_carry_bits(offsets: Column) -> Column:
            def merge_bits(acc: Column, i: Column) -> Column:
                majority = shiftright(
                    state[i] - start_state[i] + offsets, self._carry_bit
                )
                return acc.bitwiseOR(
                    call_function("shiftleft", majority.bitwiseAND(self._ones), i)
                )

            return aggregate(
                index_range(lit(self.counter_bits)), lit(0).cast("bigint"), merge_bits
            )

        # Adding this offset sets a counter's carry bit exactly when it exceeds half the weight.
        return let(
            ((1 << self._carry_bit) - 1 - half_weight) * self._ones, collect_carry_bits
        )

    @property
    def _ones(self) -> int:
        return sum(1 << shift for shift in range(0, BITS, self.counter_bits))

    @property
    def _carry_bit(self) -> int:
        # Keep each counter's top bit clear, since in the last counter it is the long's sign bit.
        return self.counter_bits - 2
