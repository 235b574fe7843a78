import random

from changelake.llm.components import connected_components


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(200, 200), (None, 3), (5, None)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    group = {n: n for e in edges if None not in e for n in e}
    for a, b in edges:
        if None not in (a, b) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {n: new if g == old else g for n, g in group.items()}
    frame = spark.createDataFrame(edges, "a long, b long")
    assert dict(map(tuple, connected_components(frame).collect())) == group
    assert connected_components(frame.where("false")).collect() == []
