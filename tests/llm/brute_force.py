"""Simple, unoptimized reference implementations of the corpus operators."""

import base64
import hashlib
import http.client
import io
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import xxhash
import zstandard


def tokenize_ascii(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def simhash(text, shingle_size=3):
    words = tokenize_ascii(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    shingles = (" ".join(words[i : i + shingle_size]).encode() for i in starts)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for (i, a), (j, b) in combinations(enumerate(fingerprints), 2):
        if (a ^ b).bit_count() <= max_distance and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def remove_repeated_substrings(texts, min_length):
    """Return each text's retained bytes and the (start, length) of each removed span.

    `texts` must be in corpus order.
    """
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        runs = groupby(range(len(data)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((retained, [(run[0], len(run)) for run in removed_runs]))
    return results


def is_maximal_repeat(texts, occurrences, length):
    def get_byte_or_sentinel(i, position):
        return texts[i][position] if 0 <= position < len(texts[i]) else (i, position)

    return all(
        len({get_byte_or_sentinel(i, start + offset) for i, start in occurrences}) > 1
        for offset in (-1, length)
    )


def find_maximal_repeats(texts, min_length):
    """Map each maximal repeat to its (text index, start) occurrences.

    A repeat is maximal if its occurrences cannot all be extended by the same byte.
    """
    occurrences = {}
    for i, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences.setdefault(text[start:end], set()).add((i, start))
    repeats = (
        (substring, positions)
        for substring, positions in occurrences.items()
        if len(positions) > 1
    )
    return {
        substring: positions
        for substring, positions in repeats
        if is_maximal_repeat(texts, positions, len(substring))
    }


def leaks(text, question, answer, min_overlap=0.6):
    """Return whether any passage of `text` is contaminated by a benchmark item.

    `text`, `question` and `answer` are all lists of words.
    """

    def compute_overlap(field, passage):
        n = len(field) if len(field) < 5 else 3
        passage_ngrams = {tuple(passage[i : i + n]) for i in range(len(passage))}
        starts = [
            i
            for i in range(len(field) - n + 1)
            if tuple(field[i : i + n]) in passage_ngrams
        ]
        return len({i + offset for i in starts for offset in range(n)}) / len(field)

    stride = next(64 << n for n in range(20) if 64 << n >= len(question) + len(answer))
    for start in range(0, len(text), stride):
        passage = text[start : start + 2 * stride]
        question_overlap = compute_overlap(question or answer, passage)
        answer_matches = compute_overlap(answer or question, passage) >= min_overlap
        if (
            question_overlap >= min_overlap
            and len(question) >= 3
            or answer_matches
            and question_overlap >= min_overlap / 2
        ):
            return True
    return False


def nearest(vectors, query_ids, k):
    """Return each query's top `k` neighbor IDs by inner product, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbors = {}
    for query_id in query_ids:
        order = np.lexsort(
            (ids, -(matrix * np.array(vectors[query_id], float)).sum(axis=1))
        )
        neighbors[query_id] = [
            i for i in ids[order[: k + 1]].tolist() if i != query_id
        ][:k]
    return neighbors


def quantize_vector(vector, scale):
    return [math.floor(scale * x) for x in vector]


def k_means(points, centroids, n_iterations):
    """Return the final centroids and each point's (nearest centroid index, squared distance)."""

    def assign_points():
        distances = ((np.array(points)[:, None] - centroids) ** 2).sum(axis=2).tolist()
        return [(row.index(min(row)), min(row)) for row in distances]

    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for point, (cluster_id, _) in zip(points, assign_points()):
            clusters[cluster_id].append(point)
        centroids = [
            [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return centroids, assign_points()


def product_quantize(points, n_subspaces, codebook_size, n_iterations):
    """Return the codebooks and each point's (code, quantization error).

    Codebooks are initialized from the first `codebook_size` points.
    """
    width = len(points[0]) // n_subspaces
    subspaces = (
        [point[i * width : (i + 1) * width] for point in points]
        for i in range(n_subspaces)
    )
    codebooks, assignments = zip(
        *(
            k_means(subvectors, subvectors[:codebook_size], n_iterations)
            for subvectors in subspaces
        )
    )
    encoded = [
        (bytes(code for code, _ in row), sum(error for _, error in row))
        for row in zip(*assignments)
    ]
    return list(codebooks), encoded


def word_pairs(text):
    """Return the text's bigrams, using the empty string as the start and end token."""
    words = tokenize_ascii(text)
    return list(zip(["", *words], [*words, ""]))


def compute_unigram_statistics(training_texts, texts):
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 likelihood."""
    counts = Counter(word for text in training_texts for _, word in word_pairs(text))
    denominator = counts.total() + len(counts) + 1
    frequencies_per_text = (
        [counts[word] for _, word in word_pairs(text)] for text in texts
    )
    return [
        (
            len(frequencies),
            np.count_nonzero(frequencies),
            sum(math.log10((n + 1) / denominator) for n in frequencies),
        )
        for frequencies in frequencies_per_text
    ]


class ChineseRestaurantProcess:
    """Chinese restaurant process that tracks table sizes explicitly.

    The base probability comes from `parent`, or is `uniform` if there is no parent.
    """

    def __init__(self, prior, rng, parent=None, uniform=None):
        self.prior = prior
        self.chance = rng
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)
        self.n_tables = 0
        self.n_customers = 0

    def _weights(self, word):
        base_probability = (
            self.parent.probability(word) if self.parent else self.uniform
        )
        new_table_weight = (
            self.prior.strength + self.prior.discount * self.n_tables
        ) * base_probability
        return [
            *(size - self.prior.discount for size in self.tables[word]),
            new_table_weight,
        ]

    def probability(self, word):
        return sum(self._weights(word)) / (self.prior.strength + self.n_customers)

    def seat(self, word):
        sizes = self.tables[word]
        (table,) = self.chance.choices(range(len(sizes) + 1), self._weights(word))
        if table == len(sizes):
            sizes.append(0)
            self.n_tables += 1
            if self.parent:
                self.parent.seat(word)
        sizes[table] += 1
        self.n_customers += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table,) = self.chance.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.n_customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.n_tables -= 1
            if self.parent:
                self.parent.unseat(word)


def pitman_yor_probabilities(training_texts, query_bigrams, sampler, n_sweeps):
    """Return each query bigram's mean probability, Gibbs sampling one customer at a time."""
    rng = random.Random(0)
    bigrams = [bigram for text in training_texts for bigram in word_pairs(text)]
    parent = ChineseRestaurantProcess(
        sampler.parent, rng, uniform=1 / (len(dict(bigrams)) + 1)
    )
    restaurants = defaultdict(
        lambda: ChineseRestaurantProcess(sampler.contexts, rng, parent)
    )
    for context, word in bigrams:
        restaurants[context].seat(word)
    means = dict.fromkeys(query_bigrams, 0)
    for sweep in range(-10, n_sweeps):
        for context, word in bigrams:
            restaurants[context].unseat(word)
            restaurants[context].seat(word)
        for context, word in means if sweep >= 0 else ():
            means[context, word] += restaurants[context].probability(word) / n_sweeps
    return means


def match_url_rule(url, rules):
    """Return (host, path, best matching rule, action), given (action, host, path) rules."""
    without_scheme = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", without_scheme).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=[None] * 4)[2:]


def find_blocked_aliases(edges, blocked_nodes):
    """Return all nodes connected to a blocked node, using union-find."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    blocked_roots = set(map(find_root, blocked_nodes))
    return {node for node in parents if find_root(node) in blocked_roots}


def archived_pages(content):
    """Return (URL, payload) for each page in a WARC stream, reading records by Content-Length."""
    stream = io.BytesIO(content)
    payloads = {}
    pages = []
    while version := stream.readline():
        headers = http.client.parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        record_id = headers["WARC-Record-ID"]
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert record_id not in payloads
        payloads[record_id] = block.partition(b"\r\n\r\n")[2]
        if headers["WARC-Type"] != "warcinfo":
            pages.append((headers, headers["WARC-Refers-To"] or record_id))
    for headers, payload_record_id in pages:
        sha1 = base64.b32encode(
            hashlib.sha1(payloads[payload_record_id]).digest()
        ).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{sha1}"
    return sorted(
        (headers["WARC-Target-URI"], payloads[payload_record_id])
        for headers, payload_record_id in pages
    )


def quality_score(text, model):
    """Compute the quality score, using a new compressor for each block and dictionary."""
    data = (text or "").encode()
    dictionaries = model.dictionaries
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        dictionaries.level, min_match=6, write_content_size=False, write_dict_id=False
    )
    n_blocks = math.ceil(len(data) / 2048)
    bytes_saved = 0
    for i in range(n_blocks):
        block = data[len(data) * i // n_blocks : len(data) * (i + 1) // n_blocks]
        for sign, content in ((1, dictionaries.bad), (-1, dictionaries.good)):
            dictionary = zstandard.ZstdCompressionDict(content)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=compression_params
            )
            bytes_saved += sign * len(compressor.compress(block))
    log_odds = model.prior + (
        model.slope * bytes_saved + model.intercept * len(data)
    ) / (len(data) + 64)
    return 1 / (1 + math.exp(-log_odds))


def expected_severity(text, get_weight, thresholds, grades):
    """Return the expected grade from the probabilities of exceeding each ordinal threshold.

    The features are the text's words and their five-character stems.
    """
    words = re.findall(r"[^\W_]+", (text or "").lower())
    term_counts = Counter(words + [word[:5] for word in words if len(word) > 5])
    score = sum(get_weight(term) * math.log(1 + n) for term, n in term_counts.items())
    steps = zip(np.diff(grades), thresholds, strict=True)
    return grades[0] + sum(
        step / (1 + math.exp(threshold - score)) for step, threshold in steps
    )
