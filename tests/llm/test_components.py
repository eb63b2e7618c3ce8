"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from roadlens.llm import components


def test_components_match_merged_sets(spark):
    rng = random.Random(5)
    links = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)]
    links += links[:5] + [(3, 3), (500, 500)]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {n: min(g) for n, g in group.items() if min(g) != n}
