"""Groups spelling variants and typing errors of a corpus with the words that they stand for.

An edit of one letter changes only one of a word's two halves. So of two near words, one contributes its two
disjoint halves as chunks, the other all grams that stand where such a chunk can be found: at the same place, or
one further left or right. As many words share a half, the rule is applied again within the half that was edited,
down to pieces of two letters: words are joined by the untouched half together with what stays of the other one.
That keeps the groups of a join small, however common a beginning or an ending is. Pairs that meet are then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import saved

#: Runs of Latin letters. Only A to Z are put in lower case.
WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that are looked at have so many letters (4 or more) and occurrences, at least.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of the most frequent near word if that one occurs so many times more often.
LEAST_RATIO = 5


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: words of the column ``text`` with their number of occurrences in all documents.

    Words are first counted as written, and only the different ones are put in lower case. Null and empty texts have no
    words; repeated rows count again; other columns are ignored.
    """
    written = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return (written.groupBy("word").count()
            .groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("count").alias("n"))
            .where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))


def _kept(length: Column) -> Column:
    """The column ``word`` without one of the pieces that a word of ``length`` letters is cut into, for each piece.

    Halving up to four times gives the pieces. What follows the piece is taken from the end of ``word``, so in a word that
    is a letter shorter it stands one place further left.
    """
    pieces = F.when(length <= 4, 2).when(length <= 8, 4).when(length <= 16, 8).otherwise(16)
    edge = lambda piece: F.floor(piece * length / pieces).cast("int")
    without = lambda piece: F.struct(
        length.alias("length"), piece.alias("piece"),
        F.concat(F.left("word", edge(piece)), F.right("word", length - edge(piece + 1))).alias("rest"))
    return F.transform(F.sequence(F.lit(0), pieces - 1), without)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words that differ by one inserted, deleted or replaced letter, in both
    directions. ``words`` holds each word of four letters or more once, with a number ``n``."""
    length = F.length("word")
    chunks = words.select(F.explode(_kept(length)).alias("key"), F.col("word").alias("long"), F.col("n").alias("long_n"))
    grams = words.select(F.explode(F.concat(_kept(length), _kept(length + 1))).alias("key"), "word", "n")
    once = (F.col("key.length") > length) | (F.col("word") < F.col("long"))
    pairs = (chunks.join(grams, "key").where(once & (F.levenshtein("word", "long", 1) == 1))
             .select("word", "n", F.col("long").alias("near"), F.col("long_n").alias("near_n")).distinct())
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms`` (``word``, ``form``) end. They may not form a cycle. The way doubles
    with each pass, so there are about as many passes as a binary logarithm of the longest chain."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def group_variants(words: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) the word that it is a variant of.

    ``form`` is the near word with the largest number (equal ones: the first in code-point order), if that is at least
    ``least_ratio`` (2 or more) times the word's own, else null; ``form_n`` is its number, ``n_near`` the number of near
    words. ``root`` is where following the forms ends, the word itself if it has none. An empty table gives an empty result.
    """
    words = saved(words)
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = saved(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                 .withColumn("far", -F.col("best.minus") >= least_ratio * F.col("n"))
                 .select("word", "n_near", F.when(F.col("far"), F.col("best.near")).alias("form"),
                         F.when(F.col("far"), -F.col("best.minus")).alias("form_n")))
    roots = last_forms(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
