"""Data quality reporting: quarantine and count invalid rows, and fail the run in strict mode."""

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gramsieve.plans.staging import get_staging_dir

logger = logging.getLogger(__name__)


class InputError(ValueError):
    """Raised when invalid input must fail the run."""


@dataclass(frozen=True)
class QuarantineResult:
    """The rows quarantined by one check, as written to ``path``."""

    n_rows: int
    path: str
    rows: DataFrame


@dataclass
class Reporter:
    """Writes invalid rows as JSON Lines under ``folder``, which defaults to the shared checkpoint directory."""

    folder: str | None = None
    strict: bool = False
    findings: dict[str, QuarantineResult] = field(default_factory=dict)

    def report(self, check_name: str, invalid_df: DataFrame) -> QuarantineResult:
        """Quarantine ``invalid_df``. If it has any rows, log a warning, or raise ``InputError`` in strict mode."""
        spark = invalid_df.sparkSession
        path = (
            f"{self.folder or get_staging_dir(spark)}/{check_name}-{uuid.uuid4().hex}"
        )
        observation = Observation()
        example = F.first(F.to_json(F.struct(*invalid_df.columns)))
        rebalanced_df = invalid_df.hint("rebalance")
        rebalanced_df.observe(
            observation, F.count("*").alias("n_rows"), example.alias("example")
        ).write.json(path)

        metrics = observation.get
        result = QuarantineResult(
            metrics["n_rows"], path, spark.read.json(path, schema=invalid_df.schema)
        )
        self.findings[check_name] = result
        if result.n_rows:
            message = f"{check_name}: {result.n_rows} found, such as {metrics['example']}; all are in {path}"
            if self.strict:
                raise InputError(message)
            logger.warning(message)
        return result
