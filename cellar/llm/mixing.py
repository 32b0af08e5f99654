"""Mixing sources to target weights by Sainte-Laguë apportionment.

Documents are dealt into shards of bounded size.  Each shard hands out blocks
of equally many words to its sources by highest quotients, which gives every
source a whole number of blocks; a seeded order of the source's documents then
decides which words those blocks hold.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_repeats: int = 3) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    Sources in code point order (null last) weigh ``weights`` in turn and share
    the sum of all sizes.  None gets over ``most_repeats`` times its size; what
    that leaves over is shared by weight among the others until it fits.  The
    windows run over one row for each source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # Sources fill up in the order of cap / weight.  One is full if its cap is
    # under its share of what the fuller ones before it leave.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    full = totals.withColumns({"place": place, "weight": weight,
                               "cap": F.col("source_size") * most_repeats}).withColumns({
        "left": F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)),
        "sharing": F.sum("weight").over(after)}).withColumn(
        "is_full", F.col("cap") * F.col("sharing") <= F.col("left") * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything)
    open_words = (F.sum("source_size").over(everything)
                  - F.coalesce(F.sum(F.when(F.col("is_full"), F.col("cap"))).over(everything), F.lit(0)))
    return full.select("source", "source_size", F.when(F.col("is_full"), F.col("cap").cast("double"))
                       .otherwise(open_words * F.col("weight") / open_weight).alias("target"))


def apportion(votes: DataFrame, block_words: int) -> DataFrame:
    """Sainte-Laguë seats within each shard: ``shard, source, blocks``.

    ``votes(shard, source, votes)`` holds the words that are due.  A shard has
    one seat for every ``block_words`` of them, at least one, and each seat goes to the
    highest quotient votes / (2 * seats + 1).  With n parties the divisor that
    settles all seats is within n / 2 seats of the plain one, so a party's
    seats below that range are certain and only the few above are ranked.
    """
    shard = Window.partitionBy("shard")
    known = votes.where("votes > 0").withColumns({
        "all_votes": F.sum("votes").over(shard), "half": F.count(F.lit(1)).over(shard) / 2})
    known = known.withColumn("seats", F.greatest(F.lit(1), F.round(F.col("all_votes") / block_words)))
    share = F.col("votes") / F.col("all_votes")
    known = known.withColumns({
        "sure": F.greatest(F.lit(0), F.floor(share * (F.col("seats") - F.col("half")) - 0.5)).cast("long"),
        "most": F.ceil(share * (F.col("seats") + F.col("half")) + 1).cast("long")})
    known = known.withColumn("open", F.col("seats") - F.sum("sure").over(shard))
    ranked = known.withColumn("seat", F.explode(F.sequence("sure", "most"))).withColumn(
        "rank", F.row_number().over(shard.orderBy(
            (F.col("votes") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "seat")))
    return ranked.groupBy("shard", "source").agg(
        (F.first("sure") + F.count_if(F.col("rank") <= F.col("open"))).alias("blocks"))


def mix_sources(sized: DataFrame, doc_id: str = "doc_id", source: str = "source",
                size: str = "size", weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
                block_words: int = 10, shard_words: int = 500_000, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``sized``.

    ``taken`` is how many of the row's words the mix takes, repeats counted: a
    source that must give more than it has repeats all of it, and the rest
    comes from its first blocks in an order drawn by ``seed``.  At most one
    document of a source and shard is taken in part.  ``taken`` is at most
    ``most_repeats`` times the size, reruns agree, and rows of size 0 give
    nothing.  A null source is a source of its own.  Columns named like the
    results are replaced; others are kept.
    """
    kept = [c for c in sized.columns if c not in ("source_size", "target", "taken")]
    plain = sized.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                         F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    plain = stage(plain, "sizes")
    whole = plain.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = 1 + ((whole[0] or 0) + whole[1]) // shard_words
    shard = lambda c: F.pmod(F.xxhash64(F.lit(seed), c), F.lit(shards))
    targets = source_targets(plain, weights, most_repeats)
    held = plain.groupBy(shard(F.col("doc_id")).alias("shard"), "source").agg(F.sum("size").alias("held"))
    held = held.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    held = held.withColumn("votes", F.when(F.col("held") > 0, F.col("target") * F.col("held") / F.col("source_size")))
    quotas = apportion(held.select("shard", "source", "votes"), block_words).withColumnsRenamed(
        {"shard": "_k", "source": "_s"})
    # The only block of a source with few words due is a short one.
    due = F.least(F.coalesce(F.col("blocks"), F.lit(0)) * F.when(F.col("blocks") == 1, F.least(
        F.lit(block_words), F.ceil("votes"))).otherwise(block_words), F.col("held") * most_repeats)
    quotas = held.join(quotas, (F.col("shard") == F.col("_k")) & F.col("source").eqNullSafe(F.col("_s")), "left") \
        .select(F.col("shard").alias("_shard"), F.col("source").alias("_source"),
                F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
                F.col("held").alias("_held"), due.alias("_due"))

    rows = sized.select(*kept, shard(F.col(doc_id)).alias("_row_shard"))
    joined = rows.join(quotas, (F.col("_row_shard") == F.col("_shard")) & F.col(source).eqNullSafe(F.col("_source")))
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    drawn = Window.partitionBy("_shard", "_source").orderBy(
        F.xxhash64(F.lit(seed + 1), F.col(doc_id)), F.col(doc_id), words).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ahead = F.sum(words).over(drawn) - words
    once_more = F.greatest(F.lit(0), F.least(words, F.expr("_due % _held") - ahead))
    taken = F.when(F.col("_held") > 0, words * F.expr("_due div _held") + once_more).otherwise(F.lit(0))
    return joined.withColumn("taken", taken.cast("long")).select(
        *kept, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), "taken")


def taken_texts(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """Turn ``taken`` into rows: a whole copy of the document for every full
    repeat, and one with its first words for the part that is left."""
    whole = F.expr(f"taken div {size}")
    copies = F.when(F.col(size) > 0, F.sequence(F.lit(0), F.expr(f"taken div {size}"))).otherwise(F.array())
    rows = mixed.withColumn("_copy", F.explode(copies)).withColumn(
        "_words", F.when(F.col("_copy") < whole, F.col(size)).otherwise(F.expr(f"taken % {size}")))
    # Pieces that each start where a word has just ended, so joining them restores the text.
    pieces = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")
    return rows.where("_words > 0").withColumn(
        text, F.when(F.col("_words") == F.col(size), F.col(text)).otherwise(part)).drop("_copy", "_words")
