"""Commit listing years, isolating those that fail and saving them for recovery."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from seasonlake.catalog import CatalogStore
from seasonlake.functions.frames import create_literal_df, union_all
from seasonlake.jobs.load import LoadOptions, merge_batches
from seasonlake.model import INT, LONG, TEXT, schema
from seasonlake.operators.batches import ValidatedBatches
from seasonlake.sources.ledgers import LedgerFolder

# Maximum number of attempts to commit the writable years in a single transaction.
MAX_ATTEMPTS = 3

_YEAR_ERRORS_SCHEMA = schema(year=INT, error=TEXT)
_WRITE_ERRORS_SCHEMA = "failed_at string, years array<int>, error string"
_SAVED_ROWS_SCHEMA = schema(
    load_id=LONG, year=INT, season=TEXT, page=INT, pos=INT, record=TEXT
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearWriter:
    """Merges the years in ``batches`` into ``store``, recording failures in ``failed_writes``."""

    store: CatalogStore
    batches: ValidatedBatches
    options: LoadOptions
    origin: str
    failed_writes: list[dict] = field(default_factory=list)

    def commit_together(self) -> dict[int, str]:
        """Commit all writable years in one transaction and return the error for each failed year.

        After a failure, a dry-run write of each year identifies the failing ones, and the rest
        are retried together. Each item's first record is therefore selected from exactly the
        committed years, and a transient failure does not affect the resulting rows.
        """
        years, errors = sorted(self.batches.years), {}
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            if not (error := self._write(years)):
                return errors
            if attempts_left:
                errors |= self._write_each(years, on_trial=True)
                years = [year for year in years if year not in errors]
        return errors | dict.fromkeys(years, error)

    def commit_each(self) -> dict[int, str]:
        """Commit each year separately in ascending order, and return any errors by year."""
        return self._write_each(sorted(self.batches.years))

    def _write_each(
        self, years: Sequence[int], on_trial: bool = False
    ) -> dict[int, str]:
        return {
            year: error for year in years if (error := self._write([year], on_trial))
        }

    def _write(self, years: Sequence[int], on_trial: bool = False) -> str | None:
        try:
            with self.store.transaction() as transaction:
                batches = self.batches.of_years(years)
                merge_batches(transaction, batches, self.options, origin=self.origin)
                if on_trial:
                    transaction.abort()
        except Exception as exc:
            message_lines = [
                line for line in str(exc).splitlines() if not line.startswith("\t")
            ]
            error = f"{type(exc).__name__}: {' '.join(message_lines)}"
            _logger.warning(
                "could not write the %s of %s: %s", self.origin, years, error
            )
            failed_at = datetime.now(UTC).isoformat()
            self.failed_writes.append(
                {"failed_at": failed_at, "years": years, "error": error}
            )
            return error
        return None


class FailedYearLedger:
    """Tracks the years that failed to write for one media type in a ledger directory.

    ``year_errors`` lists the years that the latest job run left unwritten. ``write_errors`` (every
    failed write) and ``failed_batches`` (the failed years' raw batches) are append-only.
    """

    def __init__(self, ledgers: LedgerFolder, media_type: str):
        self._ledgers = ledgers
        self._year_errors = f"year_errors/{media_type}"
        self._write_errors = f"write_errors/{media_type}"
        self._batches = f"failed_batches/{media_type}"

    def errors(self) -> dict[int, str]:
        """Return the logged errors by year. With one row per year, they are safe to collect."""
        return dict(
            self._ledgers.read(self._year_errors, _YEAR_ERRORS_SCHEMA)
            .dropna()
            .collect()
        )

    def log(
        self, errors: Mapping[int, str], failed_writes: Sequence[Mapping] = ()
    ) -> None:
        """Append any failed writes and overwrite ``year_errors``, even if ``errors`` is empty."""
        spark = self._ledgers.spark
        if failed_writes:
            write_errors_df = create_literal_df(
                spark, failed_writes, _WRITE_ERRORS_SCHEMA
            )
            self._ledgers.append(self._write_errors, write_errors_df)
        entries = [
            {"year": year, "error": error} for year, error in sorted(errors.items())
        ]
        self._ledgers.write(
            self._year_errors,
            create_literal_df(spark, entries, _YEAR_ERRORS_SCHEMA.toDDL()),
        )

    def save(self, year: int, df: DataFrame) -> None:
        """Append the occurrences for ``year`` to any saved by earlier failures."""
        year_df = df.filter(df["year"] == year).select(_SAVED_ROWS_SCHEMA.names)
        self._ledgers.append(f"{self._batches}/{year}", year_df)

    def saved_years(self) -> list[int]:
        """Return the years that have saved batches from any job run."""
        return sorted(
            int(name) for name in self._ledgers.parts(self._batches) if name.isdigit()
        )

    def saved(self, *years: int) -> DataFrame:
        """Read all saved rows for ``years``, including a null record for each empty page."""
        return union_all(
            self._ledgers.read(f"{self._batches}/{y}", _SAVED_ROWS_SCHEMA)
            for y in years
        )
