"""Incrementally load tables from deliveries with late, duplicate and conflicting rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, when

from clickloom.functions.hashing import DEFAULT_WIDTH, content_digest
from clickloom.operators.features import parse_lines, valid_lines
from clickloom.operators.hashing import hash_encode
from clickloom.operators.metrics import click_counts
from clickloom.operators.outcomes import compute_label_upserts, get_latest_reports
from clickloom.sources.batches import AppendTable, UpsertTable
from clickloom.sources.folder import Folder
from clickloom.sources.tables import read_table
from clickloom.sources.workspace import (
    checkpoint,
    resolve_job_folder,
    create_scratch_space,
)


class DailyVectors:
    """Labelled hashed vectors, partitioned by impression date.

    A delivery consists of all rows the queue received on one date. Loading it appends files to
    the affected partitions, including those of late-arriving rows, without rewriting any data.
    """

    def __init__(self, folder: Folder, width: int) -> None:
        self._width = width
        self.table = AppendTable(
            folder,
            "impression_id long, delivery date, label double, indices array<int>,"
            " counts array<double>, day date",
            ["day"],
        )

    def load(self, log: DataFrame) -> None:
        """Append the impressions in ``log`` that are not yet in the table, in delivery order.

        A delivery is skipped only if it was already loaded with exactly the same ids.
        """
        log = valid_lines(log).withColumn("delivery", col("received_at").cast("date"))
        incoming = sorted(
            log.groupBy("delivery").agg(content_digest("impression_id")).collect()
        )
        load_history = self._receipts()
        loaded_dates = {delivery for delivery, _ in load_history}
        pending = {
            day: digest for day, digest in incoming if (day, digest) not in load_history
        }
        if not pending:
            return
        with create_scratch_space(log.sparkSession) as scratch:
            # Encode all pending deliveries in a single pass over the log.
            encoded = self._encoded(log.filter(col("delivery").isin(list(pending))))
            vectors = scratch.store(encoded, ["delivery"])
            for batch_id, (delivery, digest) in enumerate(
                pending.items(), self.table.next_batch()
            ):
                in_delivery = col("delivery") == delivery
                df = vectors.filter(in_delivery)
                # Duplicates share ``received_at``, so only deduplicate against the same delivery.
                if delivery in loaded_dates:
                    df = df.join(
                        self.table.read().filter(in_delivery),
                        "impression_id",
                        "left_anti",
                    )
                self.table.append(
                    df, batch_id, {"delivery": str(delivery), "digest": digest}
                )

    def _receipts(self) -> set[tuple[date, str | None]]:
        """Return the delivery date and content digest of every loaded batch."""
        loads = map(self.table.properties, self.table.batches())
        return {
            (date.fromisoformat(load["delivery"]), load.get("digest")) for load in loads
        }

    def _encoded(self, log: DataFrame) -> DataFrame:
        parsed = parse_lines(log.dropDuplicates(["impression_id"]))
        with_day = parsed.withColumn("day", col("logged_at").cast("date"))
        return hash_encode(with_day, self._width).select(self.table.columns)


def incremental_daily_encode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Load the live log's pending deliveries as hashed vectors and return counts per event day."""
    folder = resolve_job_folder(spark, "incremental_daily_encode", output, width=width)
    vectors = DailyVectors(folder / "vectors", width)
    vectors.load(read_table(spark, data_dir, "live_log"))
    return (
        vectors.table.read()
        .groupBy("day")
        .agg(
            *click_counts(),
            count_if(col("delivery") > col("day")).alias("n_late"),
            F.sum(size("indices")).alias("n_entries"),
        )
    )


class Labels:
    """Table of each impression's current label, its source report and the logged label."""

    def __init__(self, folder: Folder) -> None:
        self.table = UpsertTable(
            folder,
            "impression_id long, label double, logged_label double, report_id long,"
            " reported_at timestamp_ntz",
            ["impression_id"],
            ranged=True,
        )

    def start_from(self, log: DataFrame) -> None:
        """Initialize the table with the labels of a live log. No-op if already initialized."""
        logged_labels = parse_lines(log).select("impression_id", "label").distinct()
        initial_cols = {
            "logged_label": col("label"),
            "report_id": lit(None).cast("long"),
            "reported_at": lit(None).cast("timestamp_ntz"),
        }
        self.table.upsert(logged_labels.withColumns(initial_cols), batch=0)

    def apply(self, reports: DataFrame) -> None:
        """Upsert one batch of reports. Batches may arrive out of order or be replayed."""
        latest = checkpoint(get_latest_reports(reports.filter(col("label").isin(0, 1))))
        upserts = checkpoint(compute_label_upserts(self.table.rows_for(latest), latest))
        self.table.upsert(upserts, self.table.next_batch())


def merge_label_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert late clicks and reversals into the label table and return each label's outcome.

    Reports are split into ``batches`` equal ranges of ``report_id`` and applied in arrival order.
    """
    if batches < 1:
        raise ValueError(f"need at least one batch, not {batches}")
    labels = Labels(resolve_job_folder(spark, "merge_label_reports", output) / "labels")
    labels.start_from(read_table(spark, data_dir, "live_log"))
    reports = read_table(spark, data_dir, "click_reports")
    min_id, max_id = reports.agg(F.min("report_id"), F.max("report_id")).first()
    if min_id is not None:
        step = (max_id - min_id) // batches + 1
        for low in range(min_id, max_id + 1, step):
            labels.apply(
                reports.filter(
                    col("report_id").between(low, min(low + step - 1, max_id))
                )
            )
    outcome = (
        when(col("logged_label").isNull(), "inserted")
        .when(col("label") != col("logged_label"), "changed")
        .otherwise("kept")
    )
    labels_df = labels.table.read()
    return labels_df.select(
        "impression_id", "label", "report_id", outcome.alias("outcome")
    )
