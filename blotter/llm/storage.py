"""Reading the corpus tables and cutting lineage with tables in shared storage."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from blotter.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder below ``spark.checkpoint.dir`` and reads it back: later
    steps start from files that every executor sees, so a lost executor costs only its own
    unfinished tasks. The shuffle files behind ``df`` have then served and are freed at once."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that ``stored`` returned and nothing reads any more."""
    for table in tables:
        jvm, session = table.sparkSession._jvm, table.sparkSession._jsparkSession
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(session.sessionState().newHadoopConf()).delete(path, True)
