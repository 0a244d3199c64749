"""Save and load models. Each save is committed as one store version.

``TERMS`` and ``CLASSES`` are intended for users and external tools. ``LAYOUT`` and ``CLASS_COUNTS`` hold the same
counts in the format used for scoring, so loading a model requires no aggregation.
"""

from dataclasses import fields
from typing import Any

from pyspark.sql import Row, SparkSession

from gramsieve.functions.filters import (
    AllTokens,
    ByteTokens,
    KeepList,
    Matching,
    TokenFilter,
)
from gramsieve.model.classifier import Model
from gramsieve.model.config import ModelConfig
from gramsieve.model.counts import ClassCounts
from gramsieve.model.layouts import restore_layout
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import materialize_summary
from gramsieve.sources.store import Transaction, VersionedStore, Table, Version

TERMS = Table(
    "terms",
    "label string, term string, tf bigint, idf double, weight double, log_likelihood double",
)
CLASSES = Table(
    "classes",
    "label string, n_entries bigint, total_weight double, unseen double, prior double",
)
LAYOUT = Table("layout", "term string, class_df bigint")
CLASS_COUNTS = Table("tallies", "label string, n_entries bigint")
TOKEN_ALLOWLIST = Table("keep_list", "token string")


def save_model(model: Model, path: str) -> Version:
    """Save ``model`` as the current version at ``path``, replacing any existing model."""
    store = VersionedStore(model.counts.layout.table.sparkSession, path)
    with store.commit() as txn:
        txn.clear()
        write_model(txn, model)
    return store.current()


def load_model(
    spark: SparkSession, path: str, token_filter: TokenFilter | None = None
) -> Model:
    """Load the model stored at ``path``. A token filter defined in code is not saved and must be passed again."""
    version = VersionedStore(spark, path).current()
    if "model" not in version.properties:
        raise FileNotFoundError(f"No model has been saved at {path}")
    classes = materialize_summary(version.read(CLASS_COUNTS))
    totals = [Row(**model_totals) for model_totals in version.properties["totals"]]
    counts = ClassCounts(
        restore_layout(version.read(LAYOUT), classes.frame), classes, totals
    )
    return Model(read_config(version, token_filter), counts)


def write_model(txn: Transaction, model: Model) -> None:
    """Write a model's tables and config within an open transaction."""
    txn.replace(TERMS, model.terms)
    txn.replace(CLASSES, model.classes)
    txn.replace(LAYOUT, model.counts.layout.table)
    txn.replace(CLASS_COUNTS, model.counts.classes.frame)
    txn.properties["totals"] = [
        model_totals.asDict() for model_totals in model.counts.totals
    ]
    spec = model.config.terms
    term_settings = _settings(spec) | {
        "token_filter": _write_filter(txn, spec.token_filter)
    }
    txn.properties["model"] = _settings(model.config) | {"terms": term_settings}


def read_config(
    version: Version, token_filter: TokenFilter | None = None
) -> ModelConfig:
    """Read the model config from a store version."""
    model_settings = version.properties["model"]
    term_settings = model_settings["terms"] | {
        "token_filter": _read_filter(
            version, model_settings["terms"]["token_filter"], token_filter
        )
    }
    return ModelConfig(**model_settings | {"terms": TermSpec(**term_settings)})


def _settings(config: ModelConfig | TermSpec) -> dict[str, Any]:
    return {field.name: getattr(config, field.name) for field in fields(config)}


def _write_filter(txn: Transaction, token_filter: TokenFilter) -> dict[str, str]:
    match token_filter:
        case AllTokens():
            return {"kind": "all"}
        case ByteTokens():
            return {"kind": "bytes"}
        case Matching(pattern):
            return {"kind": "matching", "pattern": pattern}
        case KeepList():
            txn.replace(TOKEN_ALLOWLIST, token_filter.entries)
            return {"kind": "keep_list"}
    return {"kind": "code"}


def _read_filter(
    version: Version, filter_settings: dict[str, str], custom_filter: TokenFilter | None
) -> TokenFilter:
    match filter_settings["kind"]:
        case "all":
            return AllTokens()
        case "bytes":
            return ByteTokens()
        case "matching":
            return Matching(filter_settings["pattern"])
        case "keep_list":
            return KeepList(version.read(TOKEN_ALLOWLIST))
    if custom_filter is None:
        raise ValueError(
            "The model was trained with a filter written as code; pass it as token_filter"
        )
    return custom_filter
