import random

from curbstop.operators.graphs import connected_components, rank_chains
from tests.by_hand import reference_connected_components, group_by_label
from tests.support import to_multiset, create_df


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(1000, node) for node in range(1001, 1400)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *random_edges[:20], (5000, 5000)]
    node_labels = connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect()
    assert len(node_labels) == len({node for edge in edges for node in edge})
    assert group_by_label(node_labels) == reference_connected_components(edges)


def test_rank_chains_handles_paths_and_cycles_of_varying_length(spark):
    nodes = iter(random.Random(3).sample(range(10_000), 10_000))
    edges, expected = [], []
    for size in [*range(2, 20), 31, 32, 33, 150]:
        for is_cycle in (False, True):
            members = [next(nodes) for _ in range(size)]
            if is_cycle:
                min_index = members.index(min(members))
                members = members[min_index:] + members[:min_index]
                edges.append((members[-1], members[0]))
            edges += zip(members, members[1:])
            expected += [
                (node, members[0], hops, is_cycle) for hops, node in enumerate(members)
            ]
    assert to_multiset(
        rank_chains(create_df(spark, "source int, target int", edges))
    ) == to_multiset(expected)


def test_empty_edge_list_returns_empty_result(spark):
    assert connected_components(create_df(spark, "a int, b int", [])).isEmpty()
    assert rank_chains(create_df(spark, "source int, target int", [])).isEmpty()
