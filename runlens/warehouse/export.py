"""Headerless CSV export with the bytes of Python's ``csv.writer`` defaults.

Spark's CSV writer differs in details (it quotes a leading ``#`` and rewrites
an embedded LF), so each line is assembled from column expressions and
written with the text writer using CR LF line ends.  Fields are quoted only
when they contain a comma, a double quote, CR or LF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.ordered import with_position
from runlens.session import delete_own_folder, run_suffix

LINE_END = "\r\n"


def write_csv_file(lines: DataFrame, order: Sequence[str | Column], folder: str, file_name: str) -> DataFrame:
    """Write ``line`` values in order as the one file ``file_name`` of ``folder``, replacing an earlier export.

    The lines are sorted and numbered in many tasks and kept in the checkpoint folder;
    one task then copies them in that order.  The file appears under its name when it is
    complete.  Returns ``(file_name, line_number, line)`` of each record written; a record
    may hold line ends inside quotes.
    """
    spark = lines.sparkSession
    numbered = with_position(lines, order, "line_number")
    staging = f"{folder.rstrip('/')}/_{file_name}-{run_suffix()}"
    numbered.select("line").coalesce(1).write.option("lineSep", LINE_END).text(staging)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = hadoop.Path(staging)
    part = source.getFileSystem(conf).globStatus(hadoop.Path(f"{staging}/part-*"))[0].getPath()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(part.toUri(), conf).rename(
        part, hadoop.Path(f"{folder.rstrip('/')}/{file_name}"), overwrite
    )
    delete_own_folder(spark, staging)
    return numbered.select(F.lit(file_name).alias("file_name"), F.col("line_number").cast("bigint"), "line")
