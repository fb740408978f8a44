"""Hadoop SequenceFiles of typed (key, value) pairs as two-column tables.

Writing goes through ``RDD.saveAsSequenceFile``, which picks each Writable
from the Python value: strings become ``Text``, floats ``DoubleWritable``
and integers ``IntWritable`` or ``LongWritable`` by magnitude.  A 64-bit
column whose values fall on both sides of the 32-bit range would mix two
Writable classes in one file, which Hadoop cannot read back, so it is
rejected before anything is written.

Reading checks the key and value classes in the header of one part file
against the requested schema before any work starts, then loads all part files in parallel.
Tasks check every pair against the schema, so a part file of another kind fails the query.
Integer Writables may be read into a wider integer type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.sources.fs import _fs_path, list_files, path_exists

_INT32 = (-(2**31), 2**31 - 1)

# Writable class -> Spark types it may be read into.
_READABLE = {
    "org.apache.hadoop.io.Text": (T.StringType,),
    "org.apache.hadoop.io.IntWritable": (T.IntegerType, T.LongType),
    "org.apache.hadoop.io.LongWritable": (T.LongType,),
    "org.apache.hadoop.io.DoubleWritable": (T.DoubleType,),
    "org.apache.hadoop.io.FloatWritable": (T.FloatType, T.DoubleType),
    "org.apache.hadoop.io.BooleanWritable": (T.BooleanType,),
}
_WRITABLE_TYPES = (T.StringType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.BooleanType)


def _check_writable(df: DataFrame, column: str) -> None:
    dtype = df.schema[column].dataType
    if not isinstance(dtype, _WRITABLE_TYPES):
        raise TypeError(f"column {column!r} of type {dtype.simpleString()} cannot be stored in a SequenceFile")
    if isinstance(dtype, T.LongType):
        lo, hi = _INT32
        inside = (F.col(column) >= lo) & (F.col(column) <= hi)
        counts = df.agg(
            F.count(F.when(inside, 1)).alias("small"), F.count(F.when(~inside, 1)).alias("large")
        ).first()
        if counts["small"] and counts["large"]:
            raise TypeError(
                f"bigint column {column!r} has values both inside and outside the 32-bit range; "
                "they would be stored as two Writable classes. Cast it to string or double first."
            )


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Export two columns as SequenceFile part files; refuse an existing ``path``."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    _check_writable(df, key)
    _check_writable(df, value)
    pairs = df.select(key, value).rdd.map(tuple)
    pairs.saveAsSequenceFile(path)


def stored_classes(spark: SparkSession, path: str, files: int | None = None) -> list[tuple[str, str, str]]:
    """(file, key class, value class) from the headers of part files: of all, or of the first `files`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for f in list_files(spark, path)[:files]:
        fs, p = _fs_path(spark, f)
        reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(fs, p, conf)
        try:
            out.append((f, reader.getKeyClassName(), reader.getValueClassName()))
        finally:
            reader.close()
    return out


def read_sequence_file(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Load every part file under ``path`` as a (key, value) table.

    Raises ``TypeError`` when the first part file's classes do not fit ``schema``.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if len(schema.fields) != 2:
        raise ValueError("a SequenceFile schema has exactly two fields: key and value")
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    for f, key_cls, value_cls in stored_classes(spark, path, 1):
        for cls, field in ((key_cls, schema.fields[0]), (value_cls, schema.fields[1])):
            if not isinstance(field.dataType, _READABLE.get(cls, ())):
                raise TypeError(f"{f}: stored {cls} does not match {field.name} {field.dataType.simpleString()}")
    pairs = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(pairs, schema)
