"""Brute-force reference implementations that share no code with the operators under test."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def split_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words, n):
    """Return all word n-grams. A non-empty input with fewer than ``n`` words produces one shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def find_jaccard_components(rows, shingle_size, threshold):
    """Return (doc_id, shingle count, component id, degree) per row by comparing all pairs that share a shingle."""
    shingle_sets = [
        set(word_ngrams(split_on_whitespace(text), shingle_size)) for _, text in rows
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if Fraction(
            overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ) >= Fraction(str(threshold)):
            degrees.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for i in merged:
                    components[i] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, row in enumerate(rows)
    ]


def remove_duplicate_substrings(rows, min_bytes):
    """Return (doc_id, byte count, removed count, removed spans, retained bytes) per row by tracking every window."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                retained,
            )
        )
    return results


def compute_contamination(rows, items, ngram_size=10):
    """Return (doc_id, word count, matched word count, item ids) per row by checking every n-gram at every position."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(split_alphanumeric(text), ngram_size):
            ngram_index[ngram].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = split_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_nearest_neighbors(rows, is_query, k):
    """Return (query id, rank, neighbor id, score) for each query's top ``k`` neighbors by scoring every pair."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    results = []
    for query_id in filter(is_query, vectors):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def compute_unigram_scores(rows, is_training_doc):
    """Return (doc_id, token count, in-vocabulary count, training token count, log10 probability) per row."""
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in [*split_on_whitespace(text), None]
    )
    total, results = counts.total(), []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        results.append(
            (
                doc_id,
                len(frequencies),
                sum(count > 0 for count in frequencies),
                total,
                score,
            )
        )
    return results


class SequentialContextTree:
    """Textbook context-tree weighting, with exact block probabilities updated one bit at a time."""

    def __init__(self, depth, texts):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimates, self.children, self.weighted = (
            defaultdict(lambda: Fraction(1)) for _ in range(3)
        )
        for text in texts:
            for prefix, context, bit in self._decisions(text):
                for node, values in self._after(prefix, context, bit).items():
                    self.estimates[node], self.children[node], self.weighted[node] = (
                        values
                    )
                    self.counts[node][bit] += 1

    def _decisions(self, text):
        data = b"\xff" * self.depth + ascii_lower(text).encode() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            yield from (
                (bits[:i], data[offset - self.depth : offset], int(bits[i]))
                for i in range(8)
            )

    def _after(self, prefix, context, bit):
        """Return the leaf-to-root node updates for observing ``bit``, without applying them."""
        updates, child_ratio = {}, None
        for node in ((prefix, context[start:]) for start in range(self.depth + 1)):
            counts = self.counts[node]
            estimate = self.estimates[node] * Fraction(
                2 * counts[bit] + 1, 2 * sum(counts) + 2
            )
            children = (
                estimate if child_ratio is None else self.children[node] * child_ratio
            )
            updates[node] = estimate, children, (estimate + children) / 2
            child_ratio = updates[node][2] / self.weighted[node]
        return updates

    def log10_probability(self, text):
        """Score ``text`` without updating the model, using each bit's ratio of new to current root probability."""
        return sum(
            math.log10(
                self._after(prefix, context, bit)[prefix, b""][2]
                / self.weighted[prefix, b""]
            )
            for prefix, context, bit in self._decisions(text)
        )
