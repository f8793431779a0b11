"""Common reader result type, with quarantine handling so rejected rows are not silently lost."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from linkloom.plans.concurrent import meanwhile
from linkloom.sources.folders import child, exists

log = logging.getLogger(__name__)

QUARANTINE_DIR = "quarantine"


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def is_parquet_source(source: str) -> bool:
    """Return whether the source path ends in ``.parquet``. Other sources are read as plain text."""
    return str(source).rstrip("/").endswith(".parquet")


@dataclass(frozen=True)
class ParseResult:
    """A parsed source, split into accepted and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame

    def strict(self) -> DataFrame:
        """Return the accepted rows, or raise :class:`MalformedInputError` if any were rejected."""
        first_rejected = self.rejected.orderBy(*self.rejected.columns).first()
        if first_rejected is not None:
            raise MalformedInputError(
                f"malformed input, first at {first_rejected.asDict()!r:.300}"
            )
        return self.accepted

    def admit(self, output_dir: str, strict: bool = False) -> DataFrame:
        """Write rejected rows to ``<output_dir>/quarantine`` and return the accepted rows.

        In strict mode, any rejected row raises :class:`MalformedInputError` instead.
        """
        if strict:
            return self.strict()
        path = child(output_dir, QUARANTINE_DIR)
        observation = Observation()
        self.rejected.observe(observation, count(lit(1)).alias("n_rows")).write.parquet(
            path
        )
        log.info("quarantined %d rows in %s", observation.get["n_rows"], path)
        return self.accepted

    @contextmanager
    def admitting(self, output_dir: str, strict: bool = False) -> Iterator[DataFrame]:
        """Like :meth:`admit`, but write the quarantine concurrently with the ``with`` block."""
        spark = self.accepted.sparkSession
        # Strict mode or an existing quarantine path can fail the job, so run inline to fail fast.
        if strict or exists(spark, child(output_dir, QUARANTINE_DIR)):
            yield self.admit(output_dir, strict)
            return
        with meanwhile(spark, partial(self.admit, output_dir)):
            yield self.accepted
