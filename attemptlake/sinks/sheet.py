"""The append-only report sheet and its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attemptlake import schema
from attemptlake.sinks.tables import AutoIncrementTable

# Maps each column name to its display header in the sheet.
DISPLAY_HEADERS = {
    "created_at": "Дата",
    "total_attempts": "Всего попыток",
    "unique_users": "Уникальные пользователи",
    "successful_attempts": "Успешные попытки",
    "success_rate": "(%) успешных попыток",
    "run_cnt": "Запускали код",
    "submit_cnt": "Проверяли код",
}


def with_display_headers(report_df: DataFrame) -> DataFrame:
    """Select the seven report columns in order and rename them to their display headers."""
    return report_df.select(*DISPLAY_HEADERS).toDF(*DISPLAY_HEADERS.values())


class ReportSheet(AutoIncrementTable):
    """The sheet's rows, numbered by ``row_no``. Row 1 is the header and isn't stored."""

    first_serial = 2

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schema.SHEET_ROW_SCHEMA)

    def export_csv(self, path: str) -> None:
        """Export the sheet to a new directory as one UTF-8 CSV file, preserving cells verbatim.

        A run adds one row per day that it covers, so file size doesn't scale with attempt volume.
        """
        sorted_df = self.read().repartition(1).sortWithinPartitions("row_no")
        with_display_headers(sorted_df).write.csv(
            path,
            header=True,
            encoding="UTF-8",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
