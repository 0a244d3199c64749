"""Input tables of a data directory, preprocessed for shared use by the queries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramsieve.functions.filters import ByteTokens, KeepList
from gramsieve.jobs.run_inputs import Manifest
from gramsieve.operators.corpus import add_file_keys, labelled_corpus, unlabelled_corpus
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.sizing import ensure_parallelism
from gramsieve.sources.tables import TableReader

DUMP_FOLDER = "data/bytes"
DUMP_EXTENSION = ".bytes"


def byte_ngram_spec(n: int) -> TermSpec:
    """Return the term spec for byte n-grams of length ``n``."""
    return TermSpec(n, ByteTokens())


class Inputs(TableReader):
    """Reader for a data directory's hex dumps, disassembly listings, manifests, labels and text documents."""

    @cached_property
    def dumps(self) -> DataFrame:
        """Raw hex dumps with file keys added, including duplicates."""
        return add_file_keys(self.read("byte_files"))

    @cached_property
    def listings(self) -> DataFrame:
        """Raw disassembly listings with file keys added, including duplicates."""
        return add_file_keys(self.read("asm_files"))

    @cached_property
    def labels(self) -> DataFrame:
        """Training labels."""
        return self.read("train_labels")

    @cached_property
    def expected_labels(self) -> DataFrame:
        """Ground-truth labels for evaluating predictions."""
        return self.read("expected_labels")

    @cached_property
    def prose(self) -> DataFrame:
        """Natural-language documents, one per row."""
        return ensure_parallelism(self.read("documents"), "doc_id")

    def labelled(self, files_df: DataFrame) -> DataFrame:
        """Return the corpus of files that have a training label."""
        return labelled_corpus(files_df, self.labels)

    def unlabelled(self, files_df: DataFrame) -> DataFrame:
        """Return the corpus of files that have no training label."""
        return unlabelled_corpus(files_df, self.labels)

    def opcode_grams(self, n: int) -> TermSpec:
        """Return the term spec for n-grams of mnemonics in the manually maintained opcode allowlist."""
        return TermSpec(n, KeepList(self.read("opcodes")))

    def manifest_lines(self, *list_names: str) -> DataFrame:
        """Return the lines of the given manifests."""
        return self.read("manifest_lines").filter(F.col("list_name").isin(*list_names))

    def manifest(
        self, list_name: str, folder: str, with_labels: bool = True
    ) -> Manifest:
        """Load a manifest, including its label file if ``with_labels`` is true."""
        labels_df = (
            self.read("label_lines").filter(F.col("list_name") == list_name)
            if with_labels
            else None
        )
        return Manifest(folder, self.manifest_lines(list_name), labels_df)
