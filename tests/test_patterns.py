import os

import pytest

from incidata.operators import patterns
from incidata.plans import jobs

from .conftest import duck_over, rows


def _key(r):
    return tuple(str(v) for v in r[:2])


def _close(a, b):
    key = _key
    a, b = sorted(a, key=key), sorted(b, key=key)
    return len(a) == len(b) and all(
        all(abs(x - y) < 1e-9 if isinstance(x, float) else x == y for x, y in zip(r, s)) for r, s in zip(a, b)
    )


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("baskets", patterns.BASKETS_SQL),
        ("frequent_itemsets", patterns.FREQUENT_ITEMSETS_SQL),
        ("rules_for_category", patterns.RULES_FOR_CATEGORY_SQL),
        ("rule_mining_run", patterns.RULE_MINING_RUN_SQL),
    ],
)
def test_matches_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows(getattr(jobs, name)(spark, d))]
    exp = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in duck_over(d).execute(sql).fetchall()]
    assert _close(got, exp)


def test_hand_rules(spark):
    b = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["a", "c"],), (["b"],)], "items array<string>")
    got = {(r.antecedent, r.consequent): r for r in patterns.association_rules(b, 0.01, 0.4).collect()}
    rule = got[("c", "a")]
    assert (rule.support, rule.confidence) == (0.5, 1.0) and abs(rule.lift - 4 / 3) < 1e-12
    assert ("b", "c") not in got


def test_brute_force_itemsets(spark):
    import itertools

    # Invented baskets with repeats and one empty basket.
    data = [["x", "y", "z"], ["x", "y"], ["x", "y", "z"], ["z"], [], ["w", "x", "y", "z"], ["y", "z"]]
    b = spark.createDataFrame([(d,) for d in data], "items array<string>")
    got = {r.itemset: r.freq for r in patterns.frequent_itemsets(b, 0.0, 1, 4).collect()}
    expected = {}
    for basket in data:
        for k in range(1, 5):
            for combo in itertools.combinations(sorted(basket), k):
                expected["|".join(combo)] = expected.get("|".join(combo), 0) + 1
    assert got == expected
