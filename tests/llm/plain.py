"""Naive reference implementations used to verify the corpus operators."""

import hashlib
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def spans(text, recognizers):
    """Return (start, kind, end) for each valid match, sorted by start and then by the order of `recognizers`."""
    matches = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(matches, key=lambda span: span[0])


def span_report(doc_id, text, recognizers):
    matches = spans(text, recognizers)
    counts = Counter(kind for _, kind, _ in matches)
    digest = sha256(",".join(f"{kind}:{start}:{end}" for start, kind, end in matches))
    return (doc_id, *[counts[kind] for kind in recognizers], digest)


def remaining_words(rows, window_size):
    """Yield each row's id, word count and the words left after removing n-grams seen in a document with a lower id."""
    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(words(text), window_size):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        doc_words, removed_positions = words(text), set()
        for start, window in enumerate(windows(doc_words, window_size)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(doc_words), [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]


def find_overlaps(rows, items, window_size):
    """Yield each row's id, word count, contaminated word positions and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for window in windows(tokens, min(window_size, len(tokens))):
                item_ids_by_window[window].add(item_id)
    sizes = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start, window in enumerate(windows(tokens, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_window[window]
        yield doc_id, len(tokens), sorted(hit_positions), sorted(
            matched_item_ids - {None}
        )


def simhash(text):
    doc_words = words(lower(text))
    shingles = windows(doc_words, min(4, len(doc_words))) if doc_words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(bits) else "0" for column in zip(*bits)
        ),
        2,
    )


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)
