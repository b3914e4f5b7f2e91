"""Text jobs over topic payloads: synonym replacement before counting, dictionary
segmentation of unspaced text (forward longest match) and decoding of legacy charsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.columns import tokens
from logweave.plans.topics import distinct_records, topic_stream
from logweave.session import saved
from logweave.sources.tables import load_table

#: Terms of a dictionary that is sent to every task; a trie of that many takes about 500 MB there.
MOST_TERMS = 500_000

SYNONYM_REPLACEMENT_SQL = """
WITH RECURSIVE chain(variant, term, steps) AS (
  SELECT variant, term, 1 FROM word_variants
  UNION ALL
  SELECT c.variant, v.term, steps + 1 FROM chain c JOIN word_variants v ON c.term = v.variant WHERE steps < 50
), last AS (SELECT variant, max_by(term, steps) AS term FROM chain GROUP BY variant),
words AS (SELECT lower(trim(unnest(string_split(payload, ',')))) AS word FROM topic_records WHERE topic = 'words')
SELECT coalesce(l.term, w.word) AS word, count(*) AS cnt
FROM words w LEFT JOIN last l ON w.word = l.variant WHERE w.word <> '' GROUP BY 1
"""

DICTIONARY_SEGMENTATION_SQL = """
WITH RECURSIVE
recs AS (
  SELECT DISTINCT partition_id, "offset", payload FROM topic_records WHERE topic = 'words'
),
texts AS (
  SELECT partition_id, "offset", lower(replace(replace(payload, ',', ''), ' ', '')) AS t FROM recs
),
dict AS (
  SELECT DISTINCT w AS term FROM (SELECT lower(trim(unnest(string_split(payload, ',')))) AS w FROM recs) WHERE w <> ''
),
walk(partition_id, "offset", t, pos, term) AS (
  SELECT partition_id, "offset", t, 1, NULL::VARCHAR FROM texts WHERE length(t) > 0
  UNION ALL
  SELECT w.partition_id, w."offset", w.t,
         w.pos + coalesce((SELECT max(length(d.term)) FROM dict d WHERE starts_with(substr(w.t, w.pos), d.term)), 1),
         substr(w.t, w.pos, coalesce((SELECT max(length(d.term)) FROM dict d WHERE starts_with(substr(w.t, w.pos), d.term)), 1))
  FROM walk w WHERE w.pos <= length(w.t)
)
SELECT term, count(*) AS cnt FROM walk WHERE term IS NOT NULL GROUP BY term
"""


def final_terms(variants: DataFrame) -> DataFrame:
    """``(variant, canonical)`` with chains followed to their end: a term that is a variant of another one is replaced by that.

    Words that stand for themselves, or for each other in a circle, stay as they are, and chains that lead to them end there. Each pass doubles the
    steps that are followed and is saved, so there are about as many passes as a binary logarithm of the longest chain.
    """
    links = saved(variants.where("variant <> term").groupBy("variant").agg(F.min("term").alias("canonical")))
    found, steps, most = links, 1, links.count()
    while True:
        further = found.select(F.col("variant").alias("canonical"), F.col("canonical").alias("next"))
        moved = saved(found.join(further, "canonical", "left"))
        moving = moved.where("next is not null")
        if moving.isEmpty():
            return found
        if steps < most:
            found, steps = moved.select("variant", F.coalesce("next", "canonical").alias("canonical")), 2 * steps
        else:  # no chain has more steps than there are links: what still moves is on a circle, and all of it is reached
            circles = moving.select(F.col("next").alias("variant")).distinct()
            links = saved(links.join(circles, "variant", "left_anti"))
            found, steps, most = links, 1, links.count()


def replace_synonyms(words: DataFrame, mapping: DataFrame, col: str = "word") -> DataFrame:
    """Replace each variant by its canonical term in one pass: a left join on the variant
    (the map is reduced to one canonical per variant first) and ``coalesce``."""
    one = mapping.groupBy("variant").agg(F.min("canonical").alias("canonical"))
    j = words.join(one, words[col] == one["variant"], "left")
    return j.withColumn(col, F.coalesce("canonical", F.col(col))).drop("variant", "canonical")


def synonym_replacement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the lower-cased words of the words topic, each variant counted as its final term."""
    words = topic_stream(spark, base_dir, "words").select(F.explode(tokens("payload", ",", lower=True)).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    replaced = replace_synonyms(counted, final_terms(load_table(spark, base_dir, "word_variants")))
    return replaced.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def decode_lines(lines: DataFrame, charset: str = "GBK") -> DataFrame:
    """``text`` from the bytes in ``raw``; bytes that are no character become the replacement character.
    Blanks at the ends, wide ones too, are removed."""
    spark = lines.sparkSession
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    text = F.regexp_replace(F.decode("raw", charset), "^[\\s\u3000]+|[\\s\u3000]+$", "")
    return lines.withColumn("text", text).drop("raw")


def legacy_charset_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored GBK lines as Unicode text."""
    return decode_lines(load_table(spark, base_dir, "charset_lines")).select("line_id", "text")


def _segment_by_join(t: DataFrame, text_col: str, d: DataFrame) -> DataFrame:
    """Segmentation with a dictionary of any size.

    Every position of every text is paired with its candidate substrings up to the longest term; an equi-join with the
    dictionary finds the longest match per position. The walk over a text is an ``aggregate`` over its positions."""
    max_len = d.agg(F.max(F.length("__term"))).scalar()
    pos = t.select("__tid", F.posexplode(F.sequence(F.lit(1), F.length(text_col))).alias("__i", "__p"),
                   F.col(text_col).alias("__text")).drop("__i")
    cand = pos.select("__tid", "__p", F.explode(F.sequence(F.lit(1), F.least(max_len, F.length("__text") - F.col("__p") + 1))).alias("__l"),
                      "__text")
    cand = cand.withColumn("__term", F.substring("__text", F.col("__p"), F.col("__l")))
    best = (cand.join(d, "__term", "left_semi")
            .groupBy("__tid", "__p").agg(F.max("__l").alias("__best")))
    steps = (pos.join(best, ["__tid", "__p"], "left")
             .withColumn("__best", F.coalesce("__best", F.lit(1)))
             .groupBy("__tid").agg(F.sort_array(F.collect_list(F.struct("__p", "__best"))).alias("__steps")))
    walked = steps.join(t.select("__tid", text_col), "__tid").select(
        "__tid", F.col(text_col),
        F.aggregate("__steps",
                    F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<pos:int,len:int>>").alias("cuts")),
                    lambda acc, s: F.when(s["__p"] == acc["next"],
                                          F.struct((acc["next"] + s["__best"]).alias("next"),
                                                   F.array_append(acc["cuts"], F.struct(s["__p"].alias("pos"), s["__best"].alias("len"))).alias("cuts")))
                    .otherwise(acc))["cuts"].alias("__cuts"))
    return walked.select("__tid", F.explode("__cuts").alias("c"), text_col).select(
        F.substring(text_col, F.col("c.pos"), F.col("c.len")).alias("term"), F.col("c.pos").alias("pos"))


class Trie:
    """Terms by their characters. A node maps a character to the next node, and the empty string to nothing where a term ends."""

    def __init__(self, terms: Iterable[str]):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for character in term:
                node = node.setdefault(character, {})
            node[""] = None

    def cut(self, text: str) -> list[int]:
        """Starts of the pieces of ``text``: at each place the longest term, or else one character."""
        starts, at = [], 0
        while at < len(text):
            starts.append(at)
            node, end = self.root, at + 1
            for place in range(at, len(text)):
                node = node.get(text[place])
                if node is None:
                    break
                if "" in node:
                    end = place + 1
            at = end
        return starts


def _segment_by_trie(t: DataFrame, text_col: str, terms: list[str]) -> DataFrame:
    sent = t.sparkSession.sparkContext.broadcast(terms)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(sent.value)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                starts = trie.cut(text)
                for first in range(0, len(starts), 100_000):
                    own = starts[first:first + 100_001]
                    ends = own[1:] if len(own) > 100_000 else [*own[1:], len(text)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([text[a:b] for a, b in zip(own, ends)], pa.string()),
                        pa.array([a + 1 for a, _ in zip(own, ends)], pa.int32())], names=["term", "pos"])

    return t.select(text_col).mapInArrow(cut, "term string, pos int")


def segment(texts: DataFrame, text_col: str, dictionary: DataFrame, id_cols, term_col: str = "term",
            most_terms: int = MOST_TERMS) -> DataFrame:
    """Forward longest-match segmentation with single characters as the fallback: one row for each
    piece, with the ``term`` and its ``pos`` in the text (from 1).

    A dictionary of up to ``most_terms`` terms is sent to the tasks as a trie, which each text walks once. Larger ones are joined, which
    gives the same rows but costs more for each character. ``id_cols`` identify a text.
    """
    d = dictionary.select(F.col(term_col).alias("__term")).where(F.length("__term") > 0).distinct()
    terms = [r[0] for r in d.limit(most_terms + 1).collect()]
    t = texts.where(F.length(text_col) > 0)
    if len(terms) <= most_terms:
        return _segment_by_trie(t, text_col, terms)
    return _segment_by_join(t.withColumn("__tid", F.struct(*[F.col(c) for c in id_cols])), text_col, d)


def dictionary_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment the unspaced, lower-cased words payloads with the dictionary of all words the
    topic carries, longest match first, and count the terms."""
    recs = distinct_records(topic_stream(spark, base_dir, "words"))
    dictionary = recs.select(F.explode(tokens("payload", ",", lower=True)).alias("term"))
    texts = recs.select("partition_id", "offset", F.lower(F.regexp_replace("payload", "[, ]", "")).alias("text"))
    terms = segment(texts, "text", dictionary, ["partition_id", "offset"])
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))
