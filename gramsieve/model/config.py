"""Model configuration and preset profiles."""

import math
from dataclasses import dataclass
from typing import Any

from gramsieve.operators.terms import BYTE_VALUES, TermSpec
from gramsieve.operators.weighting import validate_alpha

IDF_MODES = ("class", "document", "none")
PRIOR_MODES = ("raw", "log")
VOCAB_SIZES = ("bytes", "observed")

PROFILES = {
    "compat": {"idf_mode": "class", "prior_mode": "raw", "vocab_size": "bytes"},
    "tfidf": {"idf_mode": "document", "prior_mode": "log", "vocab_size": "observed"},
    "multinomial": {"idf_mode": "none", "prior_mode": "log", "vocab_size": "observed"},
}


@dataclass(frozen=True)
class ModelConfig:
    """Settings for computing scores from counts. The defaults match the ``compat`` profile.

    A term's weight in a class is its count times its IDF, and its likelihood is
    ``(weight + alpha) / (class weight + alpha * V)``. A document's score for a class is the prior plus
    the log-likelihoods of all its term occurrences, including out-of-vocabulary terms.

    Attributes:
        terms: how terms are extracted from documents.
        alpha: additive smoothing parameter; must be positive.
        idf_mode: ``class`` is ln(all occurrences / classes with the term), ``document`` is
            ln(documents / documents with the term), and ``none`` disables IDF weighting.
        prior_mode: the class's relative frequency in the label map (``raw``) or its logarithm (``log``).
        vocab_size: vocabulary size V. ``bytes`` is 256^n, ``observed`` is the number of distinct training terms.
        min_docs: minimum document frequency. If set, rarer terms are dropped in both training and prediction.
    """

    terms: TermSpec = TermSpec()
    alpha: float = 1.0
    idf_mode: str = "class"
    prior_mode: str = "raw"
    vocab_size: str | float = "bytes"
    min_docs: int | None = None

    def __post_init__(self) -> None:
        validate_alpha(self.alpha)
        _validate_choice("idf_mode", self.idf_mode, IDF_MODES)
        _validate_choice("prior_mode", self.prior_mode, PRIOR_MODES)
        if isinstance(self.vocab_size, str):
            _validate_choice("vocab_size", self.vocab_size, VOCAB_SIZES)
        elif not 0 < self.vocab_size < math.inf:
            raise ValueError(f"vocab_size must be above 0, not {self.vocab_size!r}")
        if self.min_docs is not None and self.min_docs < 1:
            raise ValueError(f"min_docs must be at least 1, not {self.min_docs!r}")

    @classmethod
    def profile(cls, name: str, **overrides: Any) -> "ModelConfig":
        """Create a config from one of the ``PROFILES``, with optional overrides."""
        _validate_choice("profile", name, tuple(PROFILES))
        return cls(**{**PROFILES[name], **overrides})

    @property
    def fixed_vocab_size(self) -> float | None:
        """The vocabulary size V, or None if it is derived from the training data."""
        if self.vocab_size == "observed":
            return None
        return float(
            BYTE_VALUES**self.terms.n if self.vocab_size == "bytes" else self.vocab_size
        )

    @property
    def counts_documents(self) -> bool:
        """Whether training must compute document frequencies in addition to term frequencies."""
        return self.idf_mode == "document" or self.min_docs is not None


def _validate_choice(setting: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )
