"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text, fold=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if fold else {})
    )


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def shingles(tokens, width):
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def benchmark_overlap(docs, benchmark):
    ngram_index = defaultdict(set)
    for item in benchmark:
        for ngram in shingles(terms(item["text"]), 10):
            ngram_index[ngram] |= {str(item["item_id"])} - {"None"}
    widths, results = set(map(len, ngram_index)), {}
    for doc in docs:
        tokens = terms(doc["text"])
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(tokens, width)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + width))
                    item_ids |= ngram_index[ngram]
        digest = sha256(",".join(sorted(item_ids)))
        results[doc["doc_id"]] = (
            len(tokens),
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        )
    return results


def find_near_duplicate_groups(docs, width, threshold_pct):
    shingle_sets = {
        doc["doc_id"]: shingles(words(doc["text"], fold=True), width) for doc in docs
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeat_starts = [
        i for i, ngram in enumerate(windows(tokens, 8)) if ngram_counts[ngram] > 1
    ]
    n_repeat = len({start + offset for start in repeat_starts for offset in range(8)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 20 or 100 * n_repeat > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        is_low_quality,
    )


def remove_repeated_spans(texts, width):
    """Return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(content[i : i + width]) for i in range(len(content) - width + 1)]
        for content in contents
    ]
    counts = Counter(key for hashes in window_hashes for key in hashes)
    results = []
    for content, hashes in zip(contents, window_hashes):
        mask = bytearray(len(content))
        for start in (i for i, key in enumerate(hashes) if counts[key] > 1):
            mask[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(content, mask) if not is_removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def _extract_digits(value):
    return [int(char) for char in value if char in string.digits]


def _is_card_number(value):
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_rule_based_pii_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_mix_targets(sizes, max_epochs=3):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: rank % 3 + 1 for rank, name in enumerate(names)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(
                budget_per_weight * weights.pop(name), max_epochs * sizes[name]
            )
    return targets


def tokenize_words(text):
    return re.findall("[A-Za-z\u00c0-\u00ff]+", (text or "").translate(_LOWER))


def group_spelling_variants(counts, min_count_ratio=5):
    """Return each word's preferred form, root, count, neighbor count and preferred form's count."""
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            deletion_index[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), group in deletion_index.items():
        for word in group:
            neighbors[word] |= group - {word}
            if prefix + suffix in counts:
                neighbors[word].add(prefix + suffix)
                neighbors[prefix + suffix].add(word)
    top_neighbor = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbors.items()
        if variants
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= min_count_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        word: (
            forms.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, count in counts.items()
    }


def compute_jaccard_links(docs, width, threshold_pct):
    """Return each document's shingle count, component, link count and maximum link similarity."""
    shingle_sets = {
        doc["doc_id"]: shingles(words(doc["text"], fold=True), width) for doc in docs
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    similarities = {doc_id: [] for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            union_size := len(left) + len(right) - overlap
        ):
            similarities[left_id].append(overlap / union_size)
            similarities[right_id].append(overlap / union_size)
            if right_id not in components[left_id]:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            len(scores),
            max(scores, default=0),
        )
        for doc_id, scores in similarities.items()
    }


def find_top_k_matches(docs, items, k=10):
    """Score all documents and return each item's top ``k`` as (item_id, rank, doc_id, score)."""
    term_freqs = [
        (doc["doc_id"], Counter(terms(doc["text"])))
        for doc in docs
        if terms(doc["text"])
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    results = []
    length_norms = [
        10 + 90 * counts.total() * n_docs // n_terms for _, counts in term_freqs
    ]
    for item in items:
        idf_weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms(item["text"])
        }
        ranking = []
        for (doc_id, counts), norm in zip(term_freqs, length_norms):
            score = sum(
                weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
                for term, weight in idf_weights.items()
            )
            ranking += [(-score, doc_id is None, doc_id)] * (score > 0)
        for rank, (neg_score, _, doc_id) in enumerate(sorted(ranking)[:k], 1):
            results.append((item["item_id"], rank, doc_id, -neg_score))
    return results


def classify_urls(pages, rules, spam_words, damping=0.85):
    """Return the host, path, matching rule and verdict for each page."""

    def split_url(url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        return host.translate(_LOWER), path

    def match_rule(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule.host}"))
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        return max(matching_rules, key=lambda rule: len(rule.name), default=None)

    paths_by_host = defaultdict(list)
    links = Counter()
    seeds = {}
    for page in pages:
        host, path = split_url(page["url"])
        paths_by_host[host].append(path)
        linked_hosts = {
            split_url(url)[0]
            for url in re.findall('href="(http[^"]*)', page["html"] or "")
        }
        links.update((host, target) for target in linked_hosts - {host} if host)
    for host in {*paths_by_host, *(target for _, target in links)} - {""}:
        host_paths = paths_by_host.get(host, ["/"])
        votes = Counter(
            rule.verdict for path in host_paths if (rule := match_rule(host, path))
        )
        if set(re.split("[.:-]", host)) & set(spam_words) or 2 * votes["block"] > len(
            host_paths
        ):
            seeds[host] = "block"
        elif votes["allow"] > votes["block"]:
            seeds[host] = "allow"

    def propagate_scores(verdict, edges):
        scores = seed_scores = Counter(host for host in seeds if seeds[host] == verdict)
        out_degrees = Counter(source for source, _ in edges)
        for _ in range(200):
            scores, previous_scores = seed_scores.copy(), scores
            for source, target in edges:
                scores[target] += (
                    damping * previous_scores[source] / out_degrees[source]
                )
        return scores

    edges = list(links.elements())
    trust = propagate_scores("allow", edges)
    distrust = propagate_scores("block", [edge[::-1] for edge in edges])
    results = {}
    for page in pages:
        host, path = split_url(page["url"])
        is_suspect = distrust[host] >= 0.05 and distrust[host] > trust[host]
        verdict, rule = seeds.get(host, "block" if is_suspect else "allow"), match_rule(
            host, path
        )
        results[page["page_id"]] = (
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else verdict,
        )
    return results
