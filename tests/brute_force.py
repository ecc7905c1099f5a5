"""Brute-force reference implementations of the library's distributed operations."""

import csv
from collections import defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass

from tamiz.functions.text import NULL_MARKERS
from tamiz.schema import FEED_FIELDS, SALE_FIELDS
from tests.compare import query_duckdb


@dataclass
class ParsedFile:
    """A delivered file parsed with Python's built-in CSV reader."""

    text: str
    header: list[str]
    status: str
    sales: list[dict]


def parse_file(text: str) -> ParsedFile:
    lines = [line + "\n" for line in text.removeprefix("\ufeff").split("\n")[:-1]]
    reader, rows, start = csv.reader([*lines, "the end\n"]), [], 0
    for row in reader:
        if "".join(lines[start : reader.line_num]).strip():
            rows.append(row)
        start = reader.line_num
    has_unclosed_quote = row != ["the end"]

    header, *rows = rows or [[]]
    if set(FEED_FIELDS) - set(header):
        return ParsedFile(text, header, "missing_columns", [])
    if has_unclosed_quote or any(len(row) > len(header) for row in rows):
        return ParsedFile(text, header, "malformed", [])
    sales = []
    for row in rows:
        fields = dict(reversed(list(zip(header, row))))
        non_null = {
            name: value for name, value in fields.items() if value not in NULL_MARKERS
        }
        sales.append({name: non_null.get(name) for name in SALE_FIELDS})
    return ParsedFile(text, header, "ok" if sales else "empty", sales)


def parse_delivered_files(snapshot: str) -> dict[int, ParsedFile]:
    """Parse the files recorded in a snapshot, ordered by file ID."""
    texts = defaultdict(str)
    for line in query_duckdb(snapshot, "FROM ventas_csv ORDER BY file_id, line_id"):
        texts[line["file_id"]] += line["line_text"] + "\n"
    return {file_id: parse_file(text) for file_id, text in texts.items()}


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, left in enumerate(source, start=1):
        diagonal, costs[0] = costs[0], i
        for j, right in enumerate(target, start=1):
            min_cost = min(costs[j] + 1, costs[j - 1] + 1, diagonal + (left != right))
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
