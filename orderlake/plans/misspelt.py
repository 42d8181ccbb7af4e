"""Customers that were probably entered twice with typing errors.

Two texts are close when at most ``MAX_EDITS`` single characters, and at most a
fifth of the shorter text, have to change to turn one into the other.  Comparing
all texts with each other is out of the question, so pairs come from joins:

* The shorter text is cut into one piece more than edits are allowed.  At least
  one piece then stands unchanged in the longer text, with no more edits before
  it than pieces, so it is shifted by little.
* The pieces are joined to the substrings of the longer texts at such places,
  for every length that a partner may have.
* A piece that many texts share, such as the domain of email addresses, says
  little.  What is left of these texts without it is as close as the texts are,
  so it is cut again, and texts must share a piece of that too.

The joins find every close pair.  Spark's ``levenshtein`` then measures those they
find.  Each distinct text takes part once, however many customers share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.functions import strip_space
from orderlake.plans.profiles import latest_profile_rows
from orderlake.session import checkpointed, shuffle_partitions
from orderlake.sources import tables

MAX_EDITS = 2
LEAST_LENGTH_PER_EDIT = 5
# A piece that more texts share is combined with a further one.
MANY_TEXTS = 30


def compared(text: str) -> Column:
    """The text as it is compared: lower case without outer white space, null if empty."""
    plain = F.lower(strip_space(text))
    return F.when(plain != "", plain)


def _edits(length: Column) -> Column:
    """How many edits a text of that length allows as the shorter one."""
    return F.least(F.lit(MAX_EDITS), F.floor(length / LEAST_LENGTH_PER_EDIT)).cast("int")


def _limit(a: str, b: str) -> Column:
    """How many edits may lie between two texts."""
    return _edits(F.least(F.char_length(a), F.char_length(b)))


def _cut(rows: DataFrame, shifts: str) -> DataFrame:
    """Each piece of texts compared as ones of length ``of``, at its place moved by each of ``shifts``.

    ``key`` stands for the pieces taken so far, ``rest`` is the text without them.
    """
    return (rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .withColumn("start", F.expr("of * piece div (edits + 1)").cast("int"))
            .withColumn("size", F.expr("of * (piece + 1) div (edits + 1) - start").cast("int"))
            .select("*", F.posexplode(F.expr(shifts)).alias("turn", "shift")).withColumn("at", F.expr("start + shift"))
            .filter("at >= 0 AND at + size <= char_length(rest)")
            # in a run of one character the next place gives the same piece and rest again
            .filter("turn = 0 OR at = 0 OR substring(rest, at, size) <> substring(rest, at + 1, size)")
            .select("text", "edits", F.expr("of - size").alias("of"),
                    F.expr("xxhash64(key, of, piece, substring(rest, at + 1, size))").alias("key"),
                    F.expr("concat(substring(rest, 1, at), substring(rest, at + size + 1))").alias("rest")))


def likely_pairs(texts: DataFrame) -> Iterator[DataFrame]:
    """Pairs ``short, long`` among distinct ``texts(text)``, every close pair among them, in several parts."""
    sized = texts.select("text", F.col("text").alias("rest"), F.char_length("text").alias("size"))
    shorts = sized.withColumn("of", F.col("size"))
    longs = sized.withColumn("of", F.explode(F.expr(f"sequence(greatest(1, size - {MAX_EDITS}), size)")))
    shorts, longs = (rows.withColumn("edits", _edits(F.col("of"))).filter("edits > 0 AND size - of <= edits")
                     .withColumn("key", F.col("of").cast("long")) for rows in (shorts, longs))
    while True:
        shorts = _cut(shorts, "array(0)")
        # as many edits before the piece as there are pieces, the others behind it
        longs = _cut(longs, "sequence(greatest(-piece, char_length(rest) - of - edits + piece), "
                            "least(piece, char_length(rest) - of + edits - piece))")
        common = (shorts.filter("of > edits").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") > MANY_TEXTS).select("key").cache())
        more = common.count()  # now its size is known, so a small table needs no shuffle of the pieces
        rare_shorts, rare_longs = (rows.join(common, "key", "left_anti").select("key", F.col("text").alias(side))
                                   for rows, side in ((shorts, "short"), (longs, "long")))
        # texts of equal length meet in both orders
        yield (rare_shorts.join(rare_longs, "key").drop("key")
               .filter("short < long OR char_length(short) < char_length(long)"))
        if more:
            shorts, longs = (checkpointed(rows.join(common, "key", "left_semi")) for rows in (shorts, longs))
        common.unpersist()
        if not more:
            return


def close_texts(texts: DataFrame) -> DataFrame:
    """Pairs of different close texts among distinct ``texts(text)``: ``a, b, distance``, in both orders."""
    parts = [checkpointed(pairs.select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"))
                          .withColumn("distance", F.levenshtein("a", "b", MAX_EDITS))
                          .filter((F.col("distance") >= 0) & (F.col("distance") <= _limit("a", "b"))))
             for pairs in likely_pairs(texts)]
    close = checkpointed(reduce(DataFrame.unionByName, parts).distinct())
    return close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))


def _close_people(people: DataFrame, column: str) -> DataFrame:
    """Pairs of people whose texts in ``column`` are equal or close, with both distances."""
    texts = people.select(F.col(column).alias("text")).filter("text IS NOT NULL").distinct()
    # a small text makes many pieces, so texts are spread whatever their size
    texts = checkpointed(texts.repartition(shuffle_partitions(people.sparkSession), "text"))
    close = close_texts(texts).select("a", "b").unionByName(texts.select(F.col("text").alias("a"), F.col("text").alias("b")))
    left, right = (people.select(F.col(column).alias(side), *[F.col(c).alias(f"{c}_{side}") for c in people.columns])
                   for side in ("a", "b"))
    return left.join(close, "a").join(right, "b").filter("id_a < id_b").select(
        "id_a", "id_b", F.levenshtein("name_a", "name_b").alias("name_distance"),
        F.levenshtein("email_a", "email_b").alias("email_distance"), _limit("name_a", "name_b").alias("name_limit"))


def misspelt_profiles(profiles: DataFrame) -> DataFrame:
    """Pairs of customers with close names or emails: ``id_a, id_b, name_distance, email_distance``.

    Takes each customer's current profile.  Both distances are given for every
    pair, unless a text is missing.
    """
    people = checkpointed(latest_profile_rows(profiles).select(
        "id", compared("name").alias("name"), compared("email").alias("email")))
    by_name = _close_people(people, "name")
    by_email = _close_people(people, "email").filter("name_distance IS NULL OR name_distance > name_limit")
    return by_name.unionByName(by_email).drop("name_limit")


def misspelt_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelt_profiles(tables.user_profiles(spark, tables_dir))


MISSPELT_PROFILES_SQL = r"""
WITH latest AS (
  SELECT id, arg_max({'name': name, 'email': email}, fetched_at) AS v FROM user_profiles
  WHERE id IS NOT NULL GROUP BY id),
people AS (
  SELECT id, nullif(lower(regexp_replace(v.name, '^\s+|\s+$', '', 'g')), '') AS name,
         nullif(lower(regexp_replace(v.email, '^\s+|\s+$', '', 'g')), '') AS email FROM latest),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, levenshtein(a.name, b.name) AS name_distance,
         levenshtein(a.email, b.email) AS email_distance,
         least(length(a.name), length(b.name)) AS name_length, least(length(a.email), length(b.email)) AS email_length
  FROM people a JOIN people b ON a.id < b.id)
SELECT id_a, id_b, name_distance::INTEGER AS name_distance, email_distance::INTEGER AS email_distance FROM pairs
WHERE name_distance <= least(2, name_length // 5) OR email_distance <= least(2, email_length // 5)"""
