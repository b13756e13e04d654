import pytest
from pyspark.sql.functions import element_at

from offermill.functions.arrays import let, scan
from offermill.llm.simhash import BITS, Ballot
from tests.helpers import table, collect_tuples


def reference_simhash(votes):
    bit_sums = (
        sum(w * (2 * (hashed >> bit & 1) - 1) for hashed, w in votes)
        for bit in range(BITS)
    )
    return sum((bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums))


@pytest.mark.parametrize("capacity", [2**14 - 1, 2**14, 2**30 - 1])
def test_packed_counters_match_reference_simhash(spark, rng, capacity):
    def generate_votes(count):
        return [
            (rng.getrandbits(BITS) - 2**63, rng.randint(1, 16)) for _ in range(count)
        ]

    at_capacity = [(-1, 1), (-1, capacity - 1)]
    tied = [(0, 1), (-1, 3), (0, 3)]
    cases = [
        at_capacity,
        tied,
        [(-1, 1), (5, capacity - 1)],
        *map(generate_votes, range(1, 40)),
    ]
    df = table(spark, zip(cases), "votes array<struct<hash: long, weight: long>>")

    counters = Ballot.holding(capacity)
    prefix_sums = scan(
        df.votes,
        counters.empty(),
        lambda acc, x: counters.vote(acc, x["hash"], x["weight"]),
    )
    tail_simhash = let(
        prefix_sums, lambda sums: counters.fingerprint(element_at(sums, -1), sums[1])
    )
    actual = [bits % 2**BITS for (bits,) in collect_tuples(df.select(tail_simhash))]
    assert actual == [reference_simhash(case[1:]) for case in cases]


def test_rejects_total_weight_above_limit():
    with pytest.raises(ValueError, match="too much"):
        Ballot.holding(2**30)
