"""Quality reports as ``;``-separated files, with one row per metric and one column per horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    when,
)

from ledgercast.functions.amounts import round_metric
from ledgercast.functions.horizons import horizon_column_names
from ledgercast.functions.keys import quoted
from ledgercast.runtime.files import Location
from ledgercast.sources.versions import VersionedOutput

_CSV_OPTIONS = {"sep": ";", "header": "true"}


class CsvReport(VersionedOutput):
    """A versioned, single-file CSV report. Readers see the most recently published version."""

    def write(self, metrics_df: DataFrame, horizons: int) -> None:
        """Transpose and write ``metrics_df``, which has one row per ``horizon`` and one column per metric, in output order."""
        metric_names = [name for name in metrics_df.columns if name != "horizon"]
        values_sql = ", ".join(
            f"CAST({quoted(metric_name)} AS DOUBLE)" for metric_name in metric_names
        )
        long_df = metrics_df.selectExpr(
            "horizon", f"posexplode(array({values_sql})) AS (line, value)"
        )
        rounded_value = round_metric(col("value"))
        long_df = long_df.withColumn(
            "text",
            when(rounded_value.isNotNull(), format_string("%.2f", rounded_value)),
        )
        pivoted_df = (
            long_df.groupBy("line")
            .pivot("horizon", list(range(1, horizons + 1)))
            .agg(F.max("text"))
        )
        horizon_columns = horizon_column_names(horizons)
        folder = self.location.new_child("report")
        (
            pivoted_df.toDF("line", *horizon_columns)
            .coalesce(1)
            .sortWithinPartitions("line")
            .select(lit(metric_names)[col("line")].alias("metric"), *horizon_columns)
            .write.options(**_CSV_OPTIONS)
            .csv(folder.path)
        )
        (part_file,) = (name for name in folder.children() if name.endswith(".csv"))
        self.publish({"file": f"{folder.name}/{part_file}", "horizons": horizons})

    @property
    def file(self) -> Location:
        """The current report file."""
        return self.location / self.record()["file"]

    def read(self) -> DataFrame:
        """Read the report, adding each metric's ``position`` in the file. Empty cells are null."""
        horizon_columns = horizon_column_names(self.record()["horizons"])
        schema = ", ".join(
            ["metric STRING", *(f"{name} DOUBLE" for name in horizon_columns)]
        )
        # With multiLine the file is read as a single partition, so row IDs are consecutive and follow line order.
        report_df = (
            self.spark.read.schema(schema)
            .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
            .csv(self.file.path)
        )
        position = (monotonically_increasing_id() + 1).cast("int")
        return report_df.select("metric", position.alias("position"), *horizon_columns)
