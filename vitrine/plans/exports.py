"""Export of the dashboard reports as JSON files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources import sinks

log = logging.getLogger(__name__)

EXPORT_COLUMNS = "report string, status string, rows long, first_date date, last_date date, path string"


def export_reports(spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str,
                   parallel: int = 4) -> DataFrame:
    """Write every report under ``folder`` and list what was written, one row per report.

    A report replaces its old file only once it is written completely.  One that fails, while
    it is planned or while it runs, is logged and listed as failed; its old file stays and the
    others go on.
    """
    def export(name: str) -> tuple:
        path = f"{folder.rstrip('/')}/{name}.json"
        try:
            report = reports[name]()
            dated = [c for c in report.columns if c == "event_date"]
            written = sinks.export_json(report, path, [*dated, *(c for c in report.columns if c not in dated)])
        except Exception:
            log.exception("report %s failed", name)
            return name, "failed", None, None, None, path
        return name, "written", written.rows, written.first_date, written.last_date, path

    with ThreadPoolExecutor(max(1, parallel)) as pool:
        return spark.createDataFrame(list(pool.map(export, reports)), EXPORT_COLUMNS)
