"""Brute-force Python reference implementations of the operators, written for clarity rather than performance."""

import math
import re
from collections import Counter

import xxhash


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return [
        b" ".join(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    ]


def simhash(text):
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles(text, 3)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_component_ids(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its component, linking pairs within `max_distance` bits."""
    labels = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in labels else [root]
        labels.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            for candidate_index, candidate in enumerate(fingerprints):
                if (
                    candidate_index not in labels
                    and (current ^ candidate).bit_count() <= max_distance
                ):
                    labels[candidate_index] = root
                    frontier.append(candidate_index)
    return [labels[index] for index in range(len(fingerprints))]


def remove_duplicate_spans(docs, window=50):
    """Return the removed spans and remaining bytes for each (id, text) pair."""
    rows = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(rows):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


class NgramModel:
    """Recursive n-gram model using interpolated absolute discounting and add-one smoothed unigrams."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        for tokens in map(self.tokens, texts):
            padded = ("start", *tokens)
            for end in range(1, len(padded)):
                self.counts.update(
                    padded[start : end + 1]
                    for start in range(max(0, end - order + 1), end + 1)
                )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        count_freqs = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            n: (count_freqs[n, 1] + 1) / (count_freqs[n, 1] + 2 * count_freqs[n, 2] + 2)
            for n in range(2, order + 1)
        }

    @staticmethod
    def tokens(text):
        return (*(text or "").encode().lower().split(), "end")

    def probability(self, context, word):
        count = self.counts[(*context, word)]
        total = self.totals[context]
        followers = self.followers[context]
        if not context:
            return (count + 1) / (total + followers + 1)
        backoff_prob = self.probability(context[1:], word)
        discount = self.discounts[len(context) + 1]
        return (
            (max(count - discount, 0) + discount * followers * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text, order):
        padded = ("start", *self.tokens(text))
        contexts = (
            padded[max(0, end - order + 1) : end] for end in range(1, len(padded))
        )
        return sum(
            math.log10(self.probability(context, word))
            for context, word in zip(contexts, padded[1:])
        )


def best_fit_free_space(lengths, capacity):
    """Pack pieces one at a time with best-fit decreasing and return the sorted free space per sequence."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    return sorted(free_space)


def find_pattern_spans(text):
    """Return (kind, start, end) for each email, IP, card and phone match, ordered by start and then rule order."""

    def extract_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
