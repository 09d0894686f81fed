"""Reader for the archived click log in any of its storage layouts.

A job's input can be a folder of tables, or the output of an upstream job that wrote the log as
``splits`` or ingested it from text as ``lines``. Downstream jobs never need to reread the raw log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from clickloom.operators.splits import SplitRule, with_split
from clickloom.sources.folder import Folder
from clickloom.sources.tables import SCHEMAS, read_table, spread

SPLITS, LINES = "splits", "lines"
_TABLE = "click_log.parquet"


class ClickLog:
    """Reader for the click log in ``data_dir``.

    Rows ingested from text use their line number as ``row_id`` and have no site or timestamp.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._base = Folder(spark, str(data_dir))
        layouts = (
            name for name in (_TABLE, SPLITS, LINES) if (self._base / name).exists()
        )
        self._form = next(layouts, _TABLE)
        self._folder = self._base / self._form

    def rows(self) -> DataFrame:
        """Return all raw rows as ``(row_id, site_id, logged_at, line)``."""
        if self._form == _TABLE:
            return read_table(self._base.spark, self._base.path, "click_log")
        return self._stored_rows()

    def split_rows(self, rule: SplitRule) -> DataFrame:
        """Return all raw rows with a ``split`` column, reusing stored splits if available."""
        rule = self.rule_in_force(rule)
        return (
            self._stored_rows("split")
            if self._form == SPLITS
            else with_split(self.rows(), rule)
        )

    def rule_in_force(self, rule: SplitRule) -> SplitRule:
        """Return the rule used for the stored splits, or ``rule`` if the log is not pre-split.

        Raises ``ValueError`` if a non-default ``rule`` conflicts with the stored one.
        """
        if self._form != SPLITS:
            return rule
        stored_rule = SplitRule(**self._folder.properties().get("rule", {}))
        if rule not in (stored_rule, SplitRule()):
            raise ValueError(
                f"{self._folder.path} was split by {stored_rule}, not by {rule}"
            )
        return stored_rule

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition rows from this log as needed for per-field processing."""
        return spread(df, self._folder, "row_id")

    def _stored_rows(self, *extra_columns: str) -> DataFrame:
        df = self._folder.read().withColumnRenamed("line_no", "row_id")
        schema = StructType.fromDDL(SCHEMAS["click_log"])
        missing_fields = (field for field in schema if field.name not in df.columns)
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_columns).select(*schema.names, *extra_columns)


def load_or_write_splits(
    folder: Folder, build_splits: Callable[[], DataFrame], rule: SplitRule
) -> DataFrame:
    """Load a job's splits, first writing them in the layout ``ClickLog`` reads if missing."""
    return (folder / SPLITS).keep(build_splits, ["split"], {"rule": asdict(rule)})
