"""Input tables and intermediate results of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.session import join_path, work_dir


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(corpus, f"{name}.parquet"))


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    The rows are computed once however often they are used, and a lost executor costs
    nothing that was already written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of ``docs`` for each row of ``chosen`` (``doc_id, text_sha256``, no row twice), with all columns.

    A row is found by identifier and text together, since either may be repeated or NULL (a NULL text counts as empty).  Rows that agree in
    both are told apart by their other columns only.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    order = F.to_json(F.struct(*others)) if others else F.lit(0)
    key = F.struct(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text"))
    found = docs.withColumn("__row", key).join(chosen.select(F.struct(F.col("doc_id").alias("id"), F.col("text_sha256").alias("text")).alias("__row")), "__row", "left_semi")
    first = F.row_number().over(Window.partitionBy("__row").orderBy(order))
    return found.withColumn("__first", first).where("__first = 1").select(*docs.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    A column used inside a higher-order function is otherwise computed again for each element.
    """
    return F.transform(F.array(value), body)[0]
