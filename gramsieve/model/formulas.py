"""The arithmetic of a model, as SQL expressions over its counts and the ``totals`` of all classes."""

from dataclasses import dataclass

from gramsieve.model.config import ModelConfig

# Per IDF mode: the total in the numerator, the term's divisor, and its logarithm summed over a class.
_IDF_COLUMNS = {
    "class": ("n_occurrences", "class_df", "class_spread"),
    "document": ("n_documents", "doc_df", "doc_spread"),
}


@dataclass(frozen=True)
class Formulas:
    """``idf`` and ``gain_scale`` apply to a term's row, and the others to a class's."""

    config: ModelConfig

    @property
    def idf(self) -> str:
        """The factor on a term's counts."""
        if self.config.idf_mode == "none":
            return "1D"
        total, divisor, _ = _IDF_COLUMNS[self.config.idf_mode]
        return f"ln(totals.{total} / {divisor})"

    @property
    def gain_scale(self) -> str:
        """What one count of a term is worth against the smoothing."""
        return f"{self.idf} / {self._alpha}"

    @property
    def total_weight(self) -> str:
        """The sum of tf * ln(total / divisor) over a class, taken apart so that it needs no second pass."""
        if self.config.idf_mode == "none":
            return "double(n_occurrences)"
        total, _, spread = _IDF_COLUMNS[self.config.idf_mode]
        return f"greatest(n_occurrences * ln(totals.{total}) - {spread}, 0D)"

    @property
    def unseen(self) -> str:
        """The log-likelihood of a term that the class lacks; null for a class without any terms."""
        fixed = self.config.fixed_vocab_size
        vocab_size = "rint(totals.vocabulary)" if fixed is None else f"{fixed}D"
        return f"if(n_terms > 0, ln({self._alpha} / ({self.total_weight} + {self._alpha} * {vocab_size})), NULL)"

    @property
    def prior(self) -> str:
        """What a class adds to every score."""
        share = "n_entries / totals.n_entries"
        return f"ln({share})" if self.config.prior_mode == "log" else share

    @property
    def _alpha(self) -> str:
        return f"{float(self.config.alpha)}D"
