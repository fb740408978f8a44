"""Word, word-length and letter statistics over a table of text lines.

All operators are lazy ``DataFrame -> DataFrame`` functions that take column
names as arguments.  Counts are hash aggregates with map-side partial
aggregation, so a hot word or a hot file costs one pre-aggregated row per
task in the shuffle, never a task holding all of its occurrences.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
``text_lines(file, line_no, text)``; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.functions.text import (
    ascii_letters,
    letters_only,
    lowercase_words,
    stripped_words,
)
from loomstat.operators.scan import ordered_scan

# DuckDB spelling of the patterns in loomstat.functions.text.
_DUCK_STRIP = "'[^a-zA-Z ' || chr(13) || chr(10) || ']'"
_DUCK_STRIPPED = f"regexp_extract_all(regexp_replace(text, {_DUCK_STRIP}, '', 'g'), '[a-zA-Z]+')"
_DUCK_LOWER = "list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x))"


def _explode_positions(df: DataFrame, array, keys: Sequence[str], name: str) -> DataFrame:
    exploded = df.select(*keys, F.posexplode(array).alias("pos", name))
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), name)


def tokenize_stripped(df: DataFrame, text: str = "text", keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per case-kept word after stripping: (*keys, pos, word).

    ``pos`` is the 1-based position of the word within its row.
    """
    return _explode_positions(df, stripped_words(text), list(keys), "word")


TOKENIZE_STRIPPED_SQL = f"""
SELECT file, line_no, unnest(generate_series(1, len(w)))::INT AS pos, unnest(w) AS word
FROM (SELECT file, line_no, {_DUCK_STRIPPED} AS w FROM text_lines)
"""


def tokenize_lowercase(df: DataFrame, text: str = "text", keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per lower-cased maximal run of ASCII letters: (*keys, pos, word)."""
    return _explode_positions(df, lowercase_words(text), list(keys), "word")


TOKENIZE_LOWERCASE_SQL = f"""
SELECT file, line_no, unnest(generate_series(1, len(w)))::INT AS pos, unnest(w) AS word
FROM (SELECT file, line_no, {_DUCK_LOWER} AS w FROM text_lines)
"""


def explode_letters(df: DataFrame, text: str = "text", keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per ASCII letter occurrence, lower-cased: (*keys, pos, letter)."""
    return _explode_positions(df, ascii_letters(text), list(keys), "letter")


EXPLODE_LETTERS_SQL = """
SELECT file, line_no, unnest(generate_series(1, len(l)))::INT AS pos, unnest(l) AS letter
FROM (SELECT file, line_no, list_transform(regexp_extract_all(text, '[a-zA-Z]'), lambda x: lower(x)) AS l
      FROM text_lines)
"""


def word_count(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each case-sensitive stripped word: (*by, word, n)."""
    words = df.select(*by, F.explode(stripped_words(text)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_DUCK_STRIPPED}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file, word, count(*)::BIGINT AS n
FROM (SELECT file, unnest({_DUCK_STRIPPED}) AS word FROM text_lines)
GROUP BY file, word
"""


def lowercase_word_count(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each lower-case word: (*by, word, n)."""
    words = df.select(*by, F.explode(lowercase_words(text)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


LOWERCASE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_DUCK_LOWER}) AS word FROM text_lines)
GROUP BY word
"""


def vocabulary(df: DataFrame, text: str = "text") -> DataFrame:
    """The distinct lower-case words: (word)."""
    return df.select(F.explode(lowercase_words(text)).alias("word")).distinct()


VOCABULARY_SQL = f"SELECT DISTINCT unnest({_DUCK_LOWER}) AS word FROM text_lines"


def vocabulary_size(df: DataFrame, text: str = "text") -> DataFrame:
    """One row: the number of distinct lower-case words and of word occurrences."""
    counts = lowercase_word_count(df, text)
    return counts.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT word)::BIGINT AS n_words, count(word)::BIGINT AS n_tokens
FROM (SELECT unnest({_DUCK_LOWER}) AS word FROM text_lines)
"""


def vocabulary_by_length(df: DataFrame, text: str = "text", bins: int = 100) -> DataFrame:
    """Distinct lower-case words per length: (word_len, n_words).

    Every length from 0 to ``bins - 1`` has a row (0 where no word has it);
    longer words add a row for their own length instead of being lost.
    """
    words = vocabulary(df, text)
    counts = words.groupBy(F.length("word").cast("int").alias("word_len")).agg(
        F.count(F.lit(1)).alias("n_words")
    )
    zero = df.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("word_len"), F.lit(0).cast("bigint").alias("n_words")
    )
    return counts.unionByName(zero).groupBy("word_len").agg(F.sum("n_words").cast("bigint").alias("n_words"))


VOCABULARY_BY_LENGTH_SQL = f"""
WITH v AS (SELECT DISTINCT unnest({_DUCK_LOWER}) AS word FROM text_lines),
c AS (SELECT length(word)::INT AS word_len, count(*)::BIGINT AS n FROM v GROUP BY 1),
b AS (SELECT range::INT AS word_len FROM range(100))
SELECT coalesce(b.word_len, c.word_len) AS word_len, coalesce(c.n, 0)::BIGINT AS n_words
FROM b FULL OUTER JOIN c ON b.word_len = c.word_len
"""


def tokens_by_length(df: DataFrame, text: str = "text") -> DataFrame:
    """Lower-case word occurrences per length: (word_len, n_tokens); no zero rows."""
    words = df.select(F.explode(lowercase_words(text)).alias("word"))
    return words.groupBy(F.length("word").cast("int").alias("word_len")).agg(
        F.count(F.lit(1)).alias("n_tokens")
    )


TOKENS_BY_LENGTH_SQL = f"""
SELECT length(word)::INT AS word_len, count(*)::BIGINT AS n_tokens
FROM (SELECT unnest({_DUCK_LOWER}) AS word FROM text_lines)
GROUP BY 1
"""


def letter_count(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each ASCII letter, case folded: (*by, letter, n).

    Each line is reduced to its lower-cased ASCII letters and split into
    characters; the partial hash aggregate then folds those rows into at
    most 26 per group and task before anything is shuffled.  Letters that
    never occur have no row.
    """
    chars = F.explode(F.split(letters_only(text), ""))
    letters = df.select(*by, chars.alias("letter")).where(F.col("letter") != "")
    return letters.groupBy(*by, "letter").agg(F.count(F.lit(1)).alias("n"))


LETTER_COUNT_SQL = """
SELECT letter, count(*)::BIGINT AS n
FROM (SELECT unnest(list_transform(regexp_extract_all(text, '[a-zA-Z]'), lambda x: lower(x))) AS letter FROM text_lines)
GROUP BY letter
"""

LETTER_COUNT_BY_FILE_SQL = """
SELECT file, letter, count(*)::BIGINT AS n
FROM (SELECT file, unnest(list_transform(regexp_extract_all(text, '[a-zA-Z]'), lambda x: lower(x))) AS letter
      FROM text_lines)
GROUP BY file, letter
"""


def letter_frequency(df: DataFrame, text: str = "text") -> DataFrame:
    """Each letter's share of all letters: (letter, n, frequency).

    The total is taken over the at most 26 rows of ``letter_count``, so the
    un-partitioned window is bounded by the alphabet, not by the data.
    """
    counts = letter_count(df, text)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("letter", "n", (F.col("n") / total).alias("frequency"))


LETTER_FREQUENCY_SQL = f"""
SELECT letter, n, n / sum(n) OVER () AS frequency FROM ({LETTER_COUNT_SQL})
"""


def word_code(word: str = "word", letters: int = 8) -> Column:
    """A number that never decreases in byte order of lower-case ASCII words.

    The first ``letters`` letters are read as base-27 digits (a = 1 ... z = 26,
    0 past the end of the word), so a shorter prefix sorts first.
    """
    w = F.col(word)
    code = F.lit(0).cast("bigint")
    for i in range(1, letters + 1):
        digit = F.when(F.length(w) >= i, F.ascii(F.substring(w, i, 1)) - 96).otherwise(0)
        code = code + digit.cast("bigint") * F.lit(27 ** (letters - i))
    return code


def running_vocabulary_by_length(df: DataFrame, text: str = "text", chunk_rows: int | None = None) -> DataFrame:
    """Growth of the vocabulary-by-length histogram: (word, word_len, n_so_far).

    Distinct words are taken in ascending byte order; ``n_so_far`` counts
    the distinct words of the same length that sort at or before the word.
    It is a running count per length (``loomstat.operators.scan``), so a
    length that holds much of the vocabulary is cut into chunks by
    ``word_code`` instead of being counted in one task.
    """
    words = vocabulary(df, text).select(
        "word", F.length("word").cast("int").alias("word_len"), word_code("word").alias("_code")
    )
    counted = ordered_scan(
        words, ["word_len"], ["word"], sums={"_n": F.lit(1).cast("bigint")}, chunk_rows=chunk_rows, bucket_by="_code"
    )
    return counted.select("word", "word_len", F.col("_n").cast("bigint").alias("n_so_far"))


RUNNING_VOCABULARY_BY_LENGTH_SQL = f"""
WITH v AS (SELECT DISTINCT unnest({_DUCK_LOWER}) AS word FROM text_lines)
SELECT word, length(word)::INT AS word_len,
       (row_number() OVER (PARTITION BY length(word) ORDER BY word))::BIGINT AS n_so_far
FROM v
"""


def approx_vocabulary_size(df: DataFrame, text: str = "text", lg_k: int = 16) -> DataFrame:
    """One row: an HLL estimate of the number of distinct lower-case words.

    Each task folds its words into a fixed-size sketch (2**lg_k registers),
    so no shuffle of distinct words happens.  With lg_k = 16 the relative
    standard error is about 0.4%, and sketch unions do not depend on how the
    input is partitioned.
    """
    words = df.select(F.explode(lowercase_words(text)).alias("word"))
    sketch = words.agg(F.hll_sketch_agg("word", lg_k).alias("_sketch"))
    return sketch.select(F.hll_sketch_estimate("_sketch").cast("double").alias("n_words_est"))


def approx_vocabulary_by_length(df: DataFrame, text: str = "text", lg_k: int = 14) -> DataFrame:
    """Per word length that occurs, an HLL estimate of its distinct words.

    About 0.8% relative standard error at lg_k = 14; small counts are exact
    because the sketch keeps a list of hashes until it fills.
    """
    words = df.select(F.explode(lowercase_words(text)).alias("word"))
    per_len = words.groupBy(F.length("word").cast("int").alias("word_len")).agg(
        F.hll_sketch_agg("word", lg_k).alias("_sketch")
    )
    return per_len.select("word_len", F.hll_sketch_estimate("_sketch").cast("double").alias("n_words_est"))


def approx_frequent_words(
    df: DataFrame,
    text: str = "text",
    min_share: float = 0.005,
    slack: float = 0.0005,
    max_items_tracked: int = 20000,
    max_report: int = 2000,
) -> DataFrame:
    """Heavy hitters among the stripped words: (word, n_est).

    A frequent-items sketch (``approx_top_k``) of ``max_items_tracked``
    counters is built per task and merged, so only sketches are shuffled.
    Its counts are off by at most about 3.5 / max_items_tracked of all
    occurrences, far below ``slack``; a word is reported when its estimate
    reaches ``min_share - slack`` of the total.  Every word at or above
    ``min_share`` is then reported, and none below ``min_share - 2 * slack``.
    ``max_report`` only needs to exceed 1 / (min_share - slack).
    """
    words = df.select(F.explode(stripped_words(text)).alias("word"))
    summary = words.agg(
        F.expr(f"approx_top_k(word, {max_report}, {max_items_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    items = summary.select(F.explode("_top").alias("_t"), "_total")
    return items.where(F.col("_t.count") >= (min_share - slack) * F.col("_total")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("bigint").alias("n_est")
    )


def distinctive_words(df: DataFrame, text: str = "text", by: str = "file", top: int = 10) -> DataFrame:
    """The ``top`` words that best tell each file from the others: (file, rank, word, n, score).

    A word scores its occurrences in the file times the logarithm of all files over the
    files that hold it, to six decimals.  Ties go to the word that sorts first, and
    words that all files hold are left out.
    """
    counts = lowercase_word_count(df, text, [by])
    holders = counts.groupBy("word").agg(F.count("*").alias("holders"))
    files = counts.agg(F.count_distinct(by)).scalar()
    scored = counts.join(holders, "word").withColumn("files", files).where("holders < files")
    scored = scored.withColumn("score", F.round(F.col("n") * F.log(F.col("files") / F.col("holders")), 6))
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(by, "rank", "word", "n", "score")


DISTINCTIVE_WORDS_SQL = f"""
WITH c AS (SELECT file, word, count(*) AS n FROM (SELECT file, unnest({_DUCK_LOWER}) AS word FROM text_lines) GROUP BY ALL),
s AS (SELECT file, word, n, round(n * ln((SELECT count(DISTINCT file) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY score DESC, word)::INT AS rank, word, n, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
