"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def connected_components(ids, edges):
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_links(docs, percent=75, width=5):
    shingle_sets = [shingles(text, width) for _, text in docs]
    postings = defaultdict(list)
    for row, (doc_id, _) in enumerate(docs):
        for shingle in shingle_sets[row] if doc_id is not None else ():
            postings[shingle].append(row)
    overlaps = Counter()
    for rows, overlap in Counter(map(tuple, postings.values())).items():
        overlaps.update(dict.fromkeys(combinations(rows, 2), overlap))
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def jaccard_groups(docs, percent=75, width=5):
    edges = [(docs[a][0], docs[b][0]) for a, b in jaccard_links(docs, percent, width)]
    components = connected_components([doc_id for doc_id, _ in docs], edges)
    return [
        (doc_id, len(shingles(text, width)), components[doc_id])
        for doc_id, text in docs
    ]


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_groups(rows, threshold=0.98):
    blocks = defaultdict(list)
    for row, (vec_id, vector, label) in enumerate(rows):
        if None not in (vec_id, label) and is_finite(vector) and any(vector):
            blocks[label, len(vector)].append(row)
    degrees, edges = Counter(), []
    for members in blocks.values():
        normed = np.array(
            [np.divide(rows[row][1], math.hypot(*rows[row][1])) for row in members]
        )
        for a, b in np.array(members)[
            np.argwhere(np.triu(normed @ normed.T >= threshold, 1))
        ]:
            degrees.update([a, b])
            edges.append((rows[a][0], rows[b][0]))
    ids = [vec_id for vec_id, _, _ in rows]
    roots = connected_components(ids, edges)
    return [
        (node, degrees[row], roots[node], roots[node] == node)
        for row, node in enumerate(ids)
    ]


def top_matches(queries, items, k=5):
    hits = []
    for query_id, query_terms in queries:
        ranked = sorted(
            (
                -sum(
                    weight * terms.get(term, 0) for term, weight in query_terms.items()
                ),
                vec_id,
            )
            for vec_id, terms in items
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return hits


def jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def has_high_entropy_window(candidate, char_class):
    starts = range(len(candidate) - char_class.window + 1)
    max_entropy = max(
        entropy(candidate[start : start + char_class.window]) for start in starts
    )
    return max_entropy > char_class.min_bits - 1e-12


def secret_spans(text, char_classes=(), allow_list=()):
    text = text or ""
    matches = [
        ("assign", match) for match in _ASSIGNMENT.finditer(text) if len(match[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    for char_class in char_classes:
        for match in re.finditer(char_class.pattern, text):
            is_allowed = any(re.search(pattern, match[0]) for pattern in allow_list)
            if not is_allowed and has_high_entropy_window(match[0], char_class):
                matches.append(("entropy", match))
    spans, max_end = [], 0
    for kind, match in sorted(matches, key=lambda item: item[1].start()):
        if kind != "entropy" or match.end() > max_end:
            spans.append((kind, *match.span()))
        max_end = max(max_end, match.end())
    return spans
