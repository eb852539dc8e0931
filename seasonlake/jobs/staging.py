"""Validate and normalize records without loading them, for inspection or downstream systems."""

from pyspark.sql import DataFrame

from seasonlake.catalog import DATASETS
from seasonlake.model import OCCURRENCE_KEY
from seasonlake.operators.batches import ValidatedBatches
from seasonlake.operators.normalize import CHILD_FIELDS, normalize_records
from seasonlake.storage.scratch import ScratchFolder
from seasonlake.storage.store import Table, TableStore


def _overwrite_tables(
    tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``tables`` in ``output_dir`` in a single commit and return the written tables."""
    table_specs = {
        name: Table(df.schema, DATASETS[name].partition_by if name in DATASETS else ())
        for name, df in tables.items()
    }
    store = TableStore(tables["quarantine"].sparkSession, output_dir, table_specs)
    with store.transaction() as transaction:
        transaction.replace(tables)
    return {name: transaction.written(name) for name in tables}


def validate_and_stage_batches(
    occurrences: DataFrame, output_dir: str, deliver_accepted: bool = True
) -> dict[str, DataFrame]:
    """Split occurrences into ``accepted`` and ``quarantine`` tables and write a ``batch_log``.

    A rejected batch is quarantined in full and can be loaded from the quarantine table.
    """
    with ScratchFolder(occurrences.sparkSession) as scratch:
        batches = ValidatedBatches.validate(occurrences, scratch)
        tables = {"quarantine": batches.rejected(), "batch_log": batches.log}
        if deliver_accepted:
            tables["accepted"] = batches.accepted().select(*OCCURRENCE_KEY, "record")
        return _overwrite_tables(tables, output_dir)


def stage_row_sets(occurrences: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the unmerged catalog rows of every well-formed occurrence, with its ``load_id``.

    Malformed records are written to the ``quarantine`` table. Returns the staged catalog tables.
    """
    with ScratchFolder(occurrences.sparkSession) as scratch:
        batches = ValidatedBatches.validate(occurrences, scratch, CHILD_FIELDS)
        staged_tables = normalize_records(batches.well_formed(), "load_id")
        written_tables = _overwrite_tables(
            {**staged_tables, "quarantine": batches.malformed()}, output_dir
        )
    return {name: written_tables[name] for name in staged_tables}
