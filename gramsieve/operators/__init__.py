"""DataFrame operators over corpora, terms, labels and scores."""
