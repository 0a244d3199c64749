"""N-gram Naive Bayes classification of large document collections on Spark DataFrames."""

from gramsieve.functions.filters import (
    AllTokens,
    ByteTokens,
    ColumnPredicate,
    KeepList,
    Matching,
    PythonPredicate,
)
from gramsieve.jobs.classify import classify_files
from gramsieve.model.classifier import Model, fit, train
from gramsieve.model.config import ModelConfig
from gramsieve.model.persistence import load_model, save_model
from gramsieve.operators.terms import TermSpec
from gramsieve.reporting import InputError, Reporter
from gramsieve.session import session_builder
from gramsieve.sources.corpus_files import read_corpus

__all__ = [
    "AllTokens",
    "ByteTokens",
    "ColumnPredicate",
    "InputError",
    "KeepList",
    "Matching",
    "Model",
    "ModelConfig",
    "PythonPredicate",
    "Reporter",
    "TermSpec",
    "classify_files",
    "fit",
    "load_model",
    "read_corpus",
    "save_model",
    "session_builder",
    "train",
]
