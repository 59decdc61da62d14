"""Ranked search over dictated reports with a stored inverted index (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.functions.text import words
from radlens.session import job_folder, new_run
from radlens.sources.readers import read_or_empty, read_table

BUCKETS = 256
#: Finished indexes and the state of the feed that they hold.
BUILT = T.StructType([T.StructField("feed", T.StringType()), T.StructField("path", T.StringType())])


def build_index(reports: DataFrame, path: str) -> None:
    """Write the index of ``reports`` to the new folder ``path``.

    ``texts`` holds each distinct report and text, ``postings`` how often each
    word occurs in them, in files by the word's hash.
    """
    documents = reports.where("report_text IS NOT NULL").select("report_id", "report_text").distinct()
    version = F.row_number().over(Window.partitionBy("report_id").orderBy("report_text"))
    (documents.withColumn("version", version).repartitionByRange("report_id").sortWithinPartitions("report_id")
     .write.option("parquet.block.size", 8 << 20).parquet(f"{path}/texts"))
    texts = reports.sparkSession.read.parquet(f"{path}/texts")
    counted = texts.select("report_id", "version", words("report_text").alias("words")).withColumn("length", F.size("words"))
    (counted.select("report_id", "version", "length", F.explode("words").alias("word"))
     .groupBy("word", "report_id", "version", "length").agg(F.count(F.lit(1)).alias("times"))
     .withColumn("bucket", _bucket(F.col("word")))
     .repartition("bucket", F.pmod(F.xxhash64("report_id"), F.lit(8))).sortWithinPartitions("bucket", "word")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    counted.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_words")).write.parquet(f"{path}/sizes")


def _bucket(word):
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def search_index(spark: SparkSession, path: str, query: str, k: int = 20) -> DataFrame:
    """The ``k`` best reports for the words of ``query``, read from the files of these words and reports alone."""
    sizes = spark.read.parquet(f"{path}/sizes").first()
    asked = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word")).select("word", _bucket(F.col("word")).alias("bucket")).collect()
    postings = (spark.read.parquet(f"{path}/postings")
                .where(F.col("bucket").isin([r.bucket for r in asked]) & F.col("word").isin([r.word for r in asked])))
    holding = F.col("holding")
    rarity = F.log(1 + (sizes.documents - holding + 0.5) / (holding + 0.5))
    weight = 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(float(sizes.mean_words or 1)))
    known = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))  # one row per word of the query
    scored = (postings.join(F.broadcast(known), "word").groupBy("report_id", "version").agg(F.sum(rarity * weight).alias("score"))
              .where("score > 0").withColumn("tie", F.round("score", 9)))
    best = scored.orderBy(F.desc("tie"), "report_id", "version").limit(k).collect()
    top = spark.createDataFrame([(i + 1, r.report_id, r.version, r.score) for i, r in enumerate(best)],
                                "rank int, report_id long, version int, score double")
    texts = spark.read.parquet(f"{path}/texts").where(F.col("report_id").isin([r.report_id for r in best]))
    return texts.join(F.broadcast(top), ["report_id", "version"]).select("rank", "report_id", "score", "report_text")


def ranked_report_search(spark: SparkSession, source_dir: str, query: str = "pulmonary embolus", k: int = 20) -> DataFrame:
    """The ``k`` reports most relevant to ``query``, best first by ``rank``.

    The first search over a feed builds its index; later ones use it until the
    feed's files change.
    """
    reports = read_table(spark, source_dir, "reports")
    files = reports.select("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("changed"))
    state = files.groupBy("file_path", "file_size", "changed").agg(F.count(F.lit(1)).alias("n"))
    mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_path", "file_size", "changed", "n").cast("decimal(20,0)"))).first()
    folder = job_folder(spark, "report_index", source_dir)
    current = [r.path for r in read_or_empty(spark, f"{folder}/built", BUILT).where(F.col("feed") == str(tuple(mark))).collect()]
    if not current:
        current = [new_run(folder)]
        build_index(reports, current[0])
        spark.createDataFrame([(str(tuple(mark)), current[0])], BUILT).coalesce(1).write.mode("append").parquet(f"{folder}/built")
    return search_index(spark, min(current), query, k)
