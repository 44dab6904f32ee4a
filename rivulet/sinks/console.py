"""Looking at results: a bounded preview of a table, and a console stream."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, rows: int = 20, truncate: bool = False) -> None:
    """Print at most ``rows`` rows (the only place rows reach the driver)."""
    df.show(rows, truncate=truncate)


def console_stream(df: DataFrame, output_mode: str = "append", rows: int = 20):
    """Start a stream printing each micro-batch's rows to the console."""
    return (df.writeStream.format("console").outputMode(output_mode)
            .option("numRows", rows).option("truncate", False).start())
