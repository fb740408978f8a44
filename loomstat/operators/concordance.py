"""Where each word occurs, by file and line, stored so that one word is found quickly.

The concordance holds one row per word, file and block of line numbers.  Blocks keep the
list of a frequent word in a long file from becoming one row of one task.
Rows are sorted by word over all files and filed under the word's first letter: a
lookup opens that letter's folder only, and there skips all row groups and pages whose
range of words does not hold the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.text import lowercase_words

BLOCK_LINES = 65_536
STORED = "word string, file string, block long, n long, lines array<long>, initial string"


def concordance_blocks(lines: DataFrame, text: str = "text", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Occurrences of every lower-case word in ``lines`` (file, line_no, ``text``): (word, file, block, n, lines).

    ``n`` counts occurrences, and ``lines`` lists the line numbers in ascending order, each once.
    """
    words = lines.select("file", "line_no", F.explode(lowercase_words(text)).alias("word"))
    return words.groupBy("word", "file", F.floor(F.col("line_no") / block_lines).alias("block")).agg(
        F.count("*").alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines")
    )


def write_concordance(lines: DataFrame, path: str, text: str = "text", block_lines: int = BLOCK_LINES) -> None:
    """Write the concordance of ``lines`` to the new folder ``path``."""
    blocks = concordance_blocks(lines, text, block_lines).withColumn("initial", F.substring("word", 1, 1))
    place = ["initial", "word", "file", "block"]
    blocks.repartitionByRange(*place).sortWithinPartitions(*place).write.partitionBy("initial").parquet(path)


def _whole_lists(blocks: DataFrame) -> DataFrame:
    lists = F.sort_array(F.collect_list(F.struct("block", "lines")))
    return blocks.groupBy("word", "file").agg(F.sum("n").alias("n"), F.flatten(lists["lines"]).alias("lines"))


def read_concordance(spark: SparkSession, path: str) -> DataFrame:
    """The whole concordance: (word, file, n, lines)."""
    return _whole_lists(spark.read.schema(STORED).parquet(path))


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """All places of one word, whatever its case: (word, file, n, lines); no row if it does not occur."""
    word = word.lower()
    blocks = spark.read.schema(STORED).parquet(path)
    return _whole_lists(blocks.where((F.col("initial") == word[:1]) & (F.col("word") == word)))


CONCORDANCE_SQL = """
WITH w AS (SELECT file, line_no, unnest(regexp_extract_all(text, '[a-zA-Z]+')) AS word FROM text_lines)
SELECT lower(word) AS word, file, count(*) AS n, list_sort(list_distinct(list(line_no))) AS lines
FROM w GROUP BY lower(word), file
"""
