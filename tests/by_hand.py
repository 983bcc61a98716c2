"""Naive pure-Python reference implementations of the operators."""

from collections import Counter, defaultdict


def group_by_label(labelled_members):
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a not in component_by_node or b not in component_by_node[a]:
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_validate(rows):
    def find_duplicates(records, column):
        counts = Counter(row[column] for row in records)
        return [row for row in records if counts[row[column]] > 1]

    def except_all(records, excluded):
        return list((Counter(records) - Counter(excluded)).elements())

    unique_id_rows = except_all(rows, find_duplicates(rows, 0))
    complete_rows = [row for row in unique_id_rows if row[1] and row[2]]
    violations = {
        "duplicate_service_id": find_duplicates(rows, 0),
        "missing_radio": [row for row in unique_id_rows if not row[1]],
        "missing_register": [row for row in unique_id_rows if not row[2]],
        "duplicate_radio": find_duplicates(complete_rows, 1),
        "duplicate_register": find_duplicates(complete_rows, 2),
    }
    remaining = except_all(complete_rows, find_duplicates(complete_rows, 1))
    return except_all(remaining, find_duplicates(remaining, 2)), [
        (reason, *row)
        for reason, invalid_rows in violations.items()
        for row in invalid_rows
    ]
