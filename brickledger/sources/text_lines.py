"""Read raw text files with line numbers."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from brickledger.functions.expressions import alias_columns
from brickledger.operators.frames import create_literal_df
from brickledger.sources import storage
from brickledger.sources.schemas import COMPARABLE_LINES_SCHEMA


def read_numbered_lines(
    spark: SparkSession, path: str, pattern: str = "*.csv*"
) -> DataFrame:
    """Read the matching files as ``file_name``, ``line_no`` (1-based) and ``line_text`` rows.

    Large files are read in parallel blocks. A line number is the line's position within its block
    plus the line count of the preceding blocks, so no file has to go through a single task.
    Carriage returns are preserved, and an empty file yields one empty line.
    """
    # Spark URL-encodes file names but does not escape plus signs.
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    # Materialize so that both uses below see the same generated positions.
    lines_df = storage.materialize(
        spark.read.text(path, lineSep="\n", pathGlobFilter=pattern).select(
            *alias_columns(
                file_name=file_name,
                block_start="_metadata.file_block_start",
                position=monotonically_increasing_id(),
                line_text="value",
            )
        )
    )
    block_key = ["file_name", "block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = storage.materialize(
        lines_df.groupBy(*block_key)
        .agg(*alias_columns(lines=count("*"), last_position=F.max("position")))
        .select(*block_key, (cumulative_lines - col("last_position")).alias("offset"))
    )
    numbered_df = lines_df.join(offsets_df, block_key).select(
        "file_name", (col("position") + col("offset")).alias("line_no"), "line_text"
    )
    empty_file_rows = [
        (entry.name, 1, "")
        for entry in storage.entries(spark, path)
        if entry.size == 0 and not entry.is_folder and fnmatchcase(entry.name, pattern)
    ]
    return numbered_df.union(
        create_literal_df(spark, empty_file_rows, COMPARABLE_LINES_SCHEMA.toDDL())
    )
