"""Corpus reports over the ``text_lines`` table of a folder of tables.

Each function takes a Spark session and the folder, and returns a lazy
DataFrame; the operators live in ``loomstat.operators.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators import text as T
from loomstat.operators.phrases import misprint_candidates as find_misprints
from loomstat.plans.tables import text_lines


def tokenize_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Case-kept words after deleting all but ASCII letters, space, CR and LF."""
    return T.tokenize_stripped(text_lines(spark, folder))


def tokenize_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case words split at every non-letter."""
    return T.tokenize_lowercase(text_lines(spark, folder))


def explode_letters(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ASCII letter occurrence."""
    return T.explode_letters(text_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each case-sensitive word."""
    return T.word_count(text_lines(spark, folder))


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive word counts per source file."""
    return T.word_count(text_lines(spark, folder), by=["file"])


def distinctive_words_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each file from the rest of the corpus."""
    return T.distinctive_words(text_lines(spark, folder))


def misprint_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rare words one letter away from a word at least 100 times as frequent."""
    return find_misprints(text_lines(spark, folder))


def lowercase_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-case word."""
    return T.lowercase_word_count(text_lines(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-case words."""
    return T.vocabulary(text_lines(spark, folder))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct words and of word occurrences."""
    return T.vocabulary_size(text_lines(spark, folder))


def vocabulary_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words per length, zero-filled over 0 to 99."""
    return T.vocabulary_by_length(text_lines(spark, folder))


def tokens_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per length."""
    return T.tokens_by_length(text_lines(spark, folder))


def letter_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each letter a to z."""
    return T.letter_count(text_lines(spark, folder))


def letter_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Letter counts per source file."""
    return T.letter_count(text_lines(spark, folder), by=["file"])


def letter_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each letter's share of all letters."""
    return T.letter_frequency(text_lines(spark, folder))


def running_vocabulary_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of the length histogram as distinct words are added in byte order."""
    return T.running_vocabulary_by_length(text_lines(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the number of distinct lower-case words."""
    return T.approx_vocabulary_size(text_lines(spark, folder))


def approx_vocabulary_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct lower-case words per length."""
    return T.approx_vocabulary_by_length(text_lines(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least 0.5% of all word occurrences."""
    return T.approx_frequent_words(text_lines(spark, folder))
