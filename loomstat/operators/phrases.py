"""Fixed expressions and likely misprints of a corpus, found from counts of its lower-case words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.functions.text import lowercase_words
from loomstat.operators.text import LOWERCASE_WORD_COUNT_SQL, lowercase_word_count


def word_pairs(df: DataFrame, text: str = "text") -> DataFrame:
    """Every two successive words of a row, counted: (first_word, second_word, n)."""
    words = df.select(lowercase_words(text).alias("words"))
    size = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("words", F.lit(1), size), F.slice("words", F.lit(2), size),
        lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")),
    )
    return words.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count("*").alias("n"))


def collocations(df: DataFrame, text: str = "text", min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side more often than chance would have it: (first_word, second_word, n, score).

    ``score`` is the log-likelihood ratio of the pair's two-by-two table.  By chance it exceeds
    10.83 for one pair in a thousand.  Pairs never cross rows.
    """
    pairs = word_pairs(df, text)
    first = pairs.groupBy("first_word").agg(F.sum("n").alias("a"))
    second = pairs.groupBy("second_word").agg(F.sum("n").alias("b"))
    total = pairs.agg(F.sum("n")).scalar()
    counted = pairs.where(F.col("n") >= min_count).join(first, "first_word").join(second, "second_word").withColumn("total", total.cast("double"))
    n, a, b, total = (F.col(c) for c in ("n", "a", "b", "total"))

    def part(cell: Column, expected: Column) -> Column:
        return F.when(cell > 0, cell * F.log(cell / expected)).otherwise(0.0)

    score = 2 * (
        part(n, a * b / total) + part(a - n, a * (total - b) / total)
        + part(b - n, (total - a) * b / total) + part(total - a - b + n, (total - a) * (total - b) / total)
    )
    scored = counted.where(n > a * b / total).withColumn("score", score)
    return scored.where(F.col("score") > min_score).select("first_word", "second_word", "n", "score")


COLLOCATIONS_SQL = """
WITH t AS (SELECT list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda x: lower(x)) AS w FROM text_lines),
p AS (SELECT unnest(w[1:len(w) - 1]) AS first_word, unnest(w[2:len(w)]) AS second_word FROM t WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY ALL),
m AS (SELECT *, (sum(n) OVER (PARTITION BY first_word))::DOUBLE AS a, (sum(n) OVER (PARTITION BY second_word))::DOUBLE AS b,
             (sum(n) OVER ())::DOUBLE AS t FROM c),
cells AS (SELECT first_word, second_word, n, a * b / t AS chance,
                 unnest([n, a - n, b - n, t - a - b + n]) AS cell,
                 unnest([a * b, a * (t - b), (t - a) * b, (t - a) * (t - b)]) / t AS expected FROM m)
SELECT first_word, second_word, n, 2 * sum(CASE WHEN cell > 0 THEN cell * ln(cell / expected) ELSE 0 END) AS score
FROM cells WHERE n >= 5 AND n > chance GROUP BY first_word, second_word, n HAVING score > 10.83
"""


def misprint_candidates(df: DataFrame, text: str = "text", min_length: int = 4, ratio: int = 100) -> DataFrame:
    """Words one letter away from a word that is ``ratio`` times as frequent: (word, n, suggestion, suggestion_n).

    The suggestion is the most frequent such word, or the first in byte order of several.
    Two words are one letter apart if leaving out one letter at the same place makes them
    equal, or if leaving out a letter of one gives the other.  So words meet by hashes of what is
    left, and no word is compared with the whole vocabulary.
    """
    counts = lowercase_word_count(df, text)
    word = F.col("word")
    places = F.sequence(F.lit(1), F.length(word))

    def without_a_letter(kind: str, at_place: bool = False) -> Column:
        def key(i: Column) -> Column:
            left = F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word)))
            return F.xxhash64(F.lit(kind), i if at_place else F.lit(0), left)

        return F.transform(places, key)

    def whole(kind: str) -> Column:
        return F.array(F.xxhash64(F.lit(kind), F.lit(0), word))

    replaced = without_a_letter("replaced", at_place=True)
    rare = counts.where(F.length(word) >= min_length).select(
        "word", "n", F.explode(F.concat(replaced, without_a_letter("too long"), whole("too short"))).alias("key")
    )
    common = counts.where(F.col("n") >= ratio).select(
        word.alias("suggestion"), F.col("n").alias("suggestion_n"),
        F.explode(F.concat(replaced, whole("too long"), without_a_letter("too short"))).alias("key"),
    )
    near = rare.join(common, "key").where((F.col("suggestion_n") >= ratio * F.col("n")) & (F.levenshtein("word", "suggestion", 1) == 1))
    best = near.groupBy("word", "n").agg(F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best"))
    return best.select("word", "n", "best.suggestion", (-F.col("best.less")).alias("suggestion_n"))


MISPRINT_CANDIDATES_SQL = f"""
WITH c AS ({LOWERCASE_WORD_COUNT_SQL})
SELECT r.word, r.n, f.word AS suggestion, f.n AS suggestion_n
FROM c r JOIN c f ON f.n >= 100 * r.n AND length(r.word) >= 4 AND levenshtein(r.word, f.word) = 1
QUALIFY row_number() OVER (PARTITION BY r.word ORDER BY f.n DESC, f.word) = 1
"""
