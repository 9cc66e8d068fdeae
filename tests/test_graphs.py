"""Test transmission clusters and generations against reference breadth-first searches in Python."""

import random
from collections import defaultdict

from epispark.operators import graphs
from epispark.plans.tracing import transmission_clusters, transmission_generations
from tests.comparison import assert_same_rows, rows, run_sql
from tests.tables import write_tables


def read_valid_links(input_dir: str) -> set[tuple[str, str]]:
    links = rows(
        run_sql(input_dir, "SELECT source_case_id, linked_case_id FROM case_links")
    )
    return {
        (source, target)
        for source, target in links
        if None not in (source, target) and source != target
    }


def compute_expected_clusters(links) -> list[tuple]:
    adjacency = defaultdict(set)
    for source, target in links:
        adjacency[source].add(target)
        adjacency[target].add(source)
    assignments = {}
    for root in sorted(adjacency):
        if root not in assignments:
            component, frontier = set(), {root}
            while frontier:
                component |= frontier
                frontier = {
                    neighbor for node in frontier for neighbor in adjacency[node]
                } - component
            assignments |= {
                member: (member, root, len(component)) for member in component
            }
    return list(assignments.values())


def compute_expected_generations(links) -> list[tuple]:
    successors = {node: set() for link in links for node in link}
    for source, target in links:
        successors[source].add(target)
    frontier = {
        node: (0, node) for node in set(successors) - {target for _, target in links}
    }
    visited = {}
    while frontier:
        visited |= frontier
        candidates = sorted(
            (root, child, depth)
            for node, (depth, root) in frontier.items()
            for child in successors[node]
        )
        frontier = {
            child: (depth + 1, root)
            for root, child, depth in reversed(candidates)
            if child not in visited
        }
    return [
        (node, *visited.get(node, (None, None)), len(children))
        for node, children in successors.items()
    ]


def write_link_tables(tmp_path, links) -> str:
    case_links = [
        {"link_id": n, "source_case_id": a, "linked_case_id": b}
        for n, (a, b) in enumerate(links)
    ]
    return write_tables(tmp_path, case_links=case_links)


def assert_graph_jobs_match_reference(spark, input_dir: str) -> None:
    links = read_valid_links(input_dir)
    assert_same_rows(
        transmission_clusters(spark, input_dir), compute_expected_clusters(links)
    )
    assert_same_rows(
        transmission_generations(spark, input_dir), compute_expected_generations(links)
    )


def test_matches_reference_on_sample_links(spark, sample_dir):
    assert_graph_jobs_match_reference(spark, sample_dir)


def test_matches_reference_with_high_degree_node(spark, awkward_dir, at_scale):
    assert_graph_jobs_match_reference(spark, awkward_dir)


def test_matches_reference_on_cycles_ties_and_random_graphs(spark, tmp_path):
    rng = random.Random(3)
    cycle_with_tail = [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c3", "tail")]
    tie_by_code_point = [("😀", "tied"), ("Ｚ", "tied"), ("tied", "next")]
    random_links = [
        (f"t{graph_id}-{rng.randrange(14)}", f"t{graph_id}-{rng.randrange(14)}")
        for graph_id in range(60)
        for _ in range(rng.randint(8, 24))
    ]
    invalid_links = [("self", "self"), (None, "c1"), ("c1", None)]
    assert_graph_jobs_match_reference(
        spark,
        write_link_tables(
            tmp_path, cycle_with_tail + tie_by_code_point + random_links + invalid_links
        ),
    )


def test_long_chain_with_bidirectional_links_converges_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    nodes = [f"n{i}" for i in random.Random(5).sample(range(600), 600)]
    calls = []
    original_counted_table = graphs.counted_table
    monkeypatch.setattr(
        graphs,
        "counted_table",
        lambda *args, **kwargs: calls.append(1)
        or original_counted_table(*args, **kwargs),
    )
    assert_graph_jobs_match_reference(
        spark,
        write_link_tables(
            tmp_path, [*zip(nodes, nodes[1:]), *zip(nodes[301:], nodes[300:])]
        ),
    )
    assert len(calls) <= 26
