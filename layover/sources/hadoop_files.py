"""Read and write two-column DataFrames through Hadoop input and output formats.

PySpark's built-in methods for these formats pickle every record through a Python worker. These
functions follow the same steps but keep the records in the JVM. They rely on Spark's converter
classes, which are not a public API, so all use of those classes is confined to this module.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
LONG = "org.apache.hadoop.io.LongWritable"
TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"


def _load_java_classes(spark: SparkSession, *class_names: str) -> list:
    return [spark._jvm.java.lang.Class.forName(name) for name in class_names]


def _to_dataframe(spark: SparkSession, pair_rdd, key_encoder) -> DataFrame:
    package = spark._jvm.org.apache.spark
    broadcast_conf = spark._jsc.broadcast(
        package.util.SerializableConfiguration(spark._jsc.hadoopConfiguration())
    )
    converter = package.api.python.WritableToJavaConverter(broadcast_conf)
    converted_rdd = package.api.python.PythonHadoopUtil.convertRDD(
        pair_rdd.rdd(), converter, converter
    )
    encoder = package.sql.Encoders.tuple(key_encoder, package.sql.Encoders.STRING())
    return DataFrame(
        spark._jsparkSession.createDataset(converted_rdd, encoder).toDF(), spark
    )


def read_text_records(
    spark: SparkSession, path: str, settings: Mapping[str, str]
) -> DataFrame:
    """Read text records as ``byte_offset`` and ``line``, applying the given Hadoop settings."""
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    for name, value in settings.items():
        hadoop_conf.set(name, value)
    pair_rdd = spark._jsc.newAPIHadoopFile(
        path, *_load_java_classes(spark, TEXT_INPUT, LONG, TEXT), hadoop_conf
    )
    records = _to_dataframe(
        spark, pair_rdd, spark._jvm.org.apache.spark.sql.Encoders.LONG()
    )
    return records.toDF("byte_offset", "line")


def read_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles of ``Text`` pairs as ``key`` and ``value`` columns."""
    min_partitions = spark.sparkContext.defaultParallelism
    pair_rdd = spark._jsc.sequenceFile(
        path, *_load_java_classes(spark, TEXT, TEXT), min_partitions
    )
    return _to_dataframe(
        spark, pair_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF("key", "value")


def write_sequence(df: DataFrame, path: str, codec: str | None = None) -> None:
    """Write two string columns as SequenceFiles, block-compressed if a codec class name is given."""
    spark = df.sparkSession
    package = spark._jvm.org.apache.spark
    string_encoder = package.sql.Encoders.STRING()
    converter = package.api.python.JavaToWritableConverter()
    pair_rdd = getattr(df._jdf, "as")(
        package.sql.Encoders.tuple(string_encoder, string_encoder)
    ).rdd()
    writable_rdd = package.api.python.PythonHadoopUtil.convertRDD(
        pair_rdd, converter, converter
    )
    classes = _load_java_classes(
        spark, TEXT, TEXT, SEQUENCE_OUTPUT, *filter(None, [codec])
    )
    package.api.java.JavaPairRDD.fromJavaRDD(writable_rdd.toJavaRDD()).saveAsHadoopFile(
        path, *classes
    )
