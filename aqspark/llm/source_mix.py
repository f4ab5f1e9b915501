"""Mixing sources to target weights by Sainte-Lague apportionment.

The word budget is dealt out in equal blocks: each block goes to the source
with the highest quotient of its target over the odd number of its next block.
A source deals its blocks on to its shards in the same way.  A shard lays its
texts end to end in a seeded order and takes as many blocks from the front as
it was dealt, starting over when it has fewer; so at most one text of a shard
is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.operators.sizing import bounded_broadcast
from aqspark.session import shared_root

#: Finest division of a source into shards, and texts that fill a shard.
BUCKETS = 4096
SHARD_TEXTS = 500

#: Columns that describe what is taken of a text.
ADDED = ["size", "source_size", "target", "taken", "repeats", "extra_words"]


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, group: list[str], order: list[str]) -> DataFrame:
    """Add ``blocks``: the seats (equal within a group) dealt to each party by
    highest quotients votes / (2 n + 1); ties go by ``order``.

    The number of seats of a party is known to within a few from its share, so
    only those few quotients of each party are ranked.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0))
    half = F.count("*").over(whole) / 2
    bounds = (parties.withColumn("_low", F.greatest(F.floor(share * (F.col(seats) - half) - 0.5), F.lit(0)))
              .withColumn("_high", F.ceil(share * (F.col(seats) + half) + 0.5)))
    bounds = (bounds.withColumn("_low", F.coalesce(F.col("_low"), F.lit(0)).cast("long"))
              .withColumn("_open", (F.col(seats) - F.sum(F.coalesce("_low", F.lit(0))).over(whole)).cast("long")))
    ranked = (bounds.withColumn("_n", F.explode_outer(F.when(
                  F.col("_high") > F.col("_low"), F.sequence("_low", F.col("_high").cast("long") - 1))))
              .withColumn("_rank", F.row_number().over(
                  whole.orderBy(F.desc(F.col(votes) / (2 * F.col("_n") + 1)), *order, "_n"))))
    won = F.sum(F.when(F.col("_n").isNotNull() & (F.col("_rank") <= F.col("_open")), 1).otherwise(0))
    return (ranked.groupBy(*parties.columns, "_low").agg(won.alias("_won"))
            .withColumn("blocks", F.col("_low") + F.col("_won")).drop("_low", "_won"))


def source_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the budget shared by
    weight, no source above ``max_repeats`` times its size, and what is cut
    off shared again among the others."""
    full_at = F.col("_limit") / F.col("weight")
    upto = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    # Sources fill up in the order of limit / weight; the level is the budget
    # that is left per weight once those that are full have been served.
    return (sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_full_at", full_at)
            .withColumn("_budget", F.sum("source_size").over(every) * budget_share)
            .withColumn("_before", F.sum("_limit").over(upto) - F.col("_limit"))
            .withColumn("_weights", F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight"))
            .withColumn("_level", (F.col("_budget") - F.col("_before")) / F.col("_weights"))
            .withColumn("_level", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(every))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_full_at", "_budget", "_before", "_weights", "_level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.0,
                max_repeats: int = 3, block_words: int = 8, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source), ``taken`` (words taken, repeats counted), ``repeats``
    (times the whole text is taken) and ``extra_words`` (taken from its front
    once more).

    ``weights`` has columns source and weight (positive; a source that it
    lacks weighs 0); without it, sources weigh 1, 2, 3 and so on, repeating, in
    code-point order with NULL last.  The budget is ``budget_share`` of all
    words.  Texts without words, or NULL, are taken 0 times.  Columns of
    ``docs`` named like the result are replaced.
    """
    shared_root(docs.sparkSession)
    rest = [c for c in docs.columns if c not in ADDED]
    texts = docs.select(
        *rest, word_count(F.col(text_col)).alias("size"), F.col(source_col).alias("_source"),
        F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BUCKETS)).cast("int").alias("_bucket"),
        F.xxhash64(F.lit(seed + 1), id_col).alias("_place"), F.col(id_col).alias("_id"))
    buckets = (texts.groupBy(F.col("_source").alias("source"), F.col("_bucket").alias("bucket"))
               .agg(F.sum("size").alias("words"), F.count("*").alias("texts")).checkpoint())

    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("texts").alias("texts"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (place - 1) % 3 + 1)
    else:
        given = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").where("weight > 0")
    wanted = source_targets(sources, budget_share, max_repeats).withColumn(
        "seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    wanted = (apportion(wanted, "target", "seats", [], [F.col("source").asc_nulls_last()])
              .withColumn("shards", F.pow(F.lit(2), F.least(
                  F.lit(12), F.ceil(F.log2(F.greatest(F.col("texts") / SHARD_TEXTS, F.lit(1)))))).cast("int"))
              .select(F.col("source").alias("_s"), "source_size", "target", "shards",
                      F.col("blocks").alias("seats")).checkpoint())

    placed = (buckets.join(bounded_broadcast(wanted), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("shard", F.col("bucket") % F.col("shards")))
    shards = (placed.groupBy("source", "shard").agg(F.sum("words").alias("shard_words"),
                                                    F.first("seats").alias("seats")))
    dealt = apportion(shards, "shard_words", "seats", ["source"], ["shard"]).select(
        F.col("source").alias("_s"), F.col("shard").alias("_shard"), "shard_words", "blocks")
    quotas = (placed.join(dealt, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_shard")))
              .select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), "shard", "source_size", "target",
                      "shard_words", F.least(F.col("blocks") * block_words, F.col("shard_words") * max_repeats)
                      .alias("quota")).checkpoint())

    ahead = (Window.partitionBy("_source", "shard").orderBy("_place", "_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = F.when(F.col("shard_words") > 0, F.floor(F.col("quota") / F.col("shard_words"))).otherwise(0)
    left = F.col("quota") - F.col("repeats") * F.col("shard_words")
    return (texts.join(bounded_broadcast(quotas), F.col("_source").eqNullSafe(F.col("_s"))
                       & (F.col("_bucket") == F.col("_b")), "left")
            .withColumn("_before", F.sum("size").over(ahead) - F.col("size"))
            .withColumn("repeats", F.coalesce(turns, F.lit(0)).cast("long"))
            .withColumn("extra_words", F.coalesce(
                F.least(F.greatest(left - F.col("_before"), F.lit(0)), "size"), F.lit(0)).cast("long"))
            .select(*rest, "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
                    F.coalesce(F.col("target").cast("double"), F.lit(0.0)).alias("target"),
                    (F.col("repeats") * F.col("size") + F.col("extra_words")).alias("taken"),
                    "repeats", "extra_words"))


def mixed_texts(docs: DataFrame, weights: DataFrame | None = None, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` as ``mix_sources`` takes them: one for each time the
    whole text is taken and, if part of it is taken once more, one that ends
    after ``extra_words`` words.  Texts taken 0 times are left out.

    ``options`` are those of ``mix_sources``, and columns named like its result
    are dropped.  An ``n_chars`` column is kept true to the new text.
    """
    mixed = mix_sources(docs, weights, text_col=text_col, **options)
    rest = [c for c in mixed.columns if c not in ADDED]
    part = F.when(F.col("extra_words") > 0, F.array("extra_words")).otherwise(F.array().cast("array<long>"))
    rows = mixed.select(*rest, "size", F.explode(F.concat(
        F.array_repeat("size", F.when(F.col("size") > 0, F.col("repeats")).otherwise(0).cast("int")), part))
        .alias("_words"))
    # Each match is a word with the white space before it, so the first ones
    # make up the front of the text.
    words = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0))
    front = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    cut = F.col("_words") < F.col("size")
    changed = {text_col: F.when(cut, front).otherwise(F.col(text_col))}
    if "n_chars" in rest:
        changed["n_chars"] = F.when(cut, F.length(front)).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return rows.withColumns(changed).select(*rest)
