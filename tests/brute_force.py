"""Brute-force reference implementation of the model, computed per term occurrence on plain dictionaries."""

import math
import random
from collections import Counter, defaultdict


def stem(path):
    name = path.rpartition("/")[2].strip()
    return name.rpartition(".")[0] if "." in name else name


def extract_terms(text, n=1, token_filter=lambda token: True):
    tokens = list(filter(token_filter, (text or "").split()))
    return [" ".join(ngram) for ngram in zip(*[tokens[offset:] for offset in range(n)])]


def group_terms_by_document(texts, n=1, token_filter=lambda token: True):
    """Return each document's terms across all of its files, given a mapping of path to text."""
    documents = defaultdict(list)
    for path, text in texts.items():
        documents[stem(path)] += extract_terms(text, n, token_filter)
    return dict(documents)


def class_counts(documents, labels):
    return Counter(
        (labels[doc], term)
        for doc in documents
        if labels.get(doc) is not None
        for term in documents[doc]
    )


def scores(documents, labels, config, test_docs=None):
    """``{(doc_id, label): score}`` for ``tested``, by default the documents without a label."""
    labels = {doc: label for doc, label in labels.items() if label is not None}
    train_docs = [doc for doc in documents if doc in labels]
    doc_freq = Counter(term for doc in train_docs for term in set(documents[doc]))
    if config.min_docs:
        documents = {
            doc: [t for t in terms if doc_freq[t] >= config.min_docs]
            for doc, terms in documents.items()
        }
    counts = class_counts(documents, labels)
    class_freq = Counter(term for _, term in counts)
    idf = {
        "class": lambda term: math.log(counts.total() / class_freq[term]),
        "document": lambda term: math.log(len(train_docs) / doc_freq[term]),
        "none": lambda term: 1.0,
    }[config.idf_mode]
    weights = defaultdict(dict)
    for (label, term), count in counts.items():
        weights[label][term] = count * idf(term)
    vocab_size = {"bytes": 256**config.terms.n, "observed": len(class_freq)}.get(
        config.vocab_size, config.vocab_size
    )

    result = {}
    for label, class_weights in weights.items():
        class_fraction = list(labels.values()).count(label) / len(labels)
        prior = (
            math.log(class_fraction) if config.prior_mode == "log" else class_fraction
        )
        denominator = math.fsum(class_weights.values()) + config.alpha * vocab_size
        for doc in documents.keys() - labels.keys() if test_docs is None else test_docs:
            if log_probs := [
                math.log((class_weights.get(term, 0) + config.alpha) / denominator)
                for term in documents.get(doc, [])
            ]:
                result[doc, label] = prior + math.fsum(log_probs)
    return result


def predictions(class_scores):
    """Return ``{doc_id: (label, score)}`` for each document's highest-scoring class."""
    worst_first = sorted(
        class_scores, key=lambda pair: (-class_scores[pair], pair[1]), reverse=True
    )
    return {doc: (label, class_scores[doc, label]) for doc, label in worst_first}


def generate_random_corpus(seed, n_files=40, n_classes=4):
    """Generate files and labels covering multi-file documents, empty and null texts, and null and orphaned labels."""
    rng = random.Random(seed)
    vocabulary = [
        "00",
        "00",
        "FF",
        "8B",
        "E8",
        "ff",
        "??",
        "unseen",
        "00401000",
        "C3",
        "90",
    ]
    texts, labels = {}, {"ghost": "0", "d1": None}
    for file_index in range(n_files):
        doc = 0 if file_index % 3 == 0 else rng.randrange(n_files)
        weighted_vocabulary = vocabulary + [vocabulary[2 + doc % n_classes % 9]] * 6
        words = rng.choices(weighted_vocabulary, k=rng.choice([0, 1, 2, 9, 30, 30]))
        text = "".join(word + rng.choice([" ", "\r\n", "\t", "\xa0"]) for word in words)
        texts[f"drop/{file_index}/d{doc}.bytes"] = (
            None if file_index % 17 == 5 else text
        )
        if doc % 3:
            labels.setdefault(f"d{doc}", str(doc % n_classes + 8))
    return texts, labels
