"""Collaborative filtering, purchase sequences and product groups, on planted data."""

import itertools
import os
import random

from basketlens.operators import sequences

ITEMS = "customer_id string, product_id long"


def test_sequences_equal_a_direct_search(spark):
    rng = random.Random(3)
    histories = [[sorted(rng.sample(range(5), rng.randint(1, 3))) for _ in range(rng.randint(1, 4))] for _ in range(10)]
    rows = [(str(i), days) for i, days in enumerate(histories)]
    table = spark.createDataFrame(rows, "customer_id string, sequence array<array<bigint>>")
    found = {tuple(map(tuple, r.pattern)): (r.customers, r.support) for r in sequences.purchase_sequences(table, 0.3).collect()}

    def follows(days, pattern):
        at = 0
        for day in days:
            if at < len(pattern) and set(pattern[at]) <= set(day):
                at += 1
        return at == len(pattern)

    sets = [c for n in (1, 2, 3) for c in itertools.combinations(range(5), n)]
    wanted, longest = {}, [()]
    while longest:
        longer = [(*pattern, one) for pattern in longest for one in sets]
        counts = {pattern: sum(follows(days, pattern) for days in histories) for pattern in longer}
        longest = [pattern for pattern, n in counts.items() if n >= 3]
        wanted |= {pattern: (counts[pattern], counts[pattern] / 10) for pattern in longest}
    assert found == wanted
