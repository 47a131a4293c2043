"""Mix sources to target weights: temperature-scaled shares, realised as epochs of permuted blocks within a token budget."""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelstat.session import scratch_path

BLOCKS = 1024
"""Blocks that each source is dealt into, and parts of the one block that the budget cuts."""


@dataclass
class Mix:
    exponent: float
    budget: float
    """Tokens of the whole mixture."""


def words_in(text: str = "text") -> Column:
    """Size of a text in words; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def choose_exponent(sources: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None,
                    budget: float | None = None, halvings: int = 30) -> Mix:
    """The largest exponent, from 0 (all sources equal) to 1 (as they are), that meets the target.

    ``sources`` has one row per source with its ``tokens``. The target is
    either an entropy of the weights, in nats, or a limit on how often the most
    repeated source is read. The bracket is halved five times per pass over the
    table, by summing at 31 exponents at once. Without a budget the mixture
    gets the fewest tokens that leave no source partly unread.

    A higher entropy asks for a smaller exponent, fewer repeats for a larger
    one; for a repetition limit this is the smallest exponent that keeps it.
    An entropy out of reach gives exponent 0, a limit out of reach exponent 1.
    """
    total, largest, smallest = sources.where("tokens > 0").agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return Mix(1.0, 0.0)
    share = F.log(F.col("tokens") / F.lit(float(total)))

    def tokens_needed(exponent: float, norm: float) -> float:
        return budget or norm * total * (largest / total) ** (1 - exponent)

    def met(exponent: float, norm: float, moment: float) -> bool:
        if target_entropy is not None:
            return log(norm) - exponent * moment / norm >= target_entropy
        repeats = tokens_needed(exponent, norm) / norm * exp((exponent - 1) * log(smallest / total)) / total
        return repeats > (max_repeats or 1.0) * (1 + 1e-9)

    low, high = 0.0, 1.0
    for _ in range(-(-halvings // 5)):
        tried = [low + (high - low) * k / 32 for k in range(1, 32)]
        sums = sources.where("tokens > 0").agg(*(f for e in tried for f in (F.sum(F.exp(share * e)), F.sum(F.exp(share * e) * share)))).first()
        below = [e for k, e in enumerate(tried) if met(e, sums[2 * k], sums[2 * k + 1])]
        step = (high - low) / 32
        low = max(below, default=low)
        high = low + step
    exponent = low if target_entropy is not None else high
    norm = sources.where("tokens > 0").agg(F.sum(F.exp(share * exponent))).first()[0]
    return Mix(exponent, tokens_needed(exponent, norm))


def _rank(block: Column, source: Column, epoch: Column, seed: int) -> Column:
    """Place of a block in a source's order for one epoch: an odd multiplier and an offset permute the 1024 blocks."""
    key = F.xxhash64(source, epoch.cast("int"), F.lit(seed))
    return F.pmod(block * (F.pmod(key, F.lit(BLOCKS // 2)) * 2 + 1) + F.pmod(F.shiftright(key, 20), F.lit(BLOCKS)), F.lit(BLOCKS))


def _cut(parts: DataFrame, by: str, left: str) -> DataFrame:
    """Per source, the first part at which the running token sum passes what is left of the budget, and what is left there."""
    running = F.sum("tokens").over(W.partitionBy("source_key").orderBy(by).rowsBetween(W.unboundedPreceding, 0))
    return (parts.withColumn("running", running).where(F.col("running") > F.col(left))
            .groupBy("source_key").agg(F.min_by(F.struct(F.col(by).alias("at"), (F.col(left) - F.col("running") + F.col("tokens")).alias("rest")), by).alias("cut"))
            .select("source_key", F.col("cut.at").alias(by), F.col("cut.rest").alias("rest")))


def mix_sources(docs: DataFrame, size: Column | None = None, target_entropy: float | None = None, max_repeats: float | None = 2.0,
                budget: float | None = None, seed: int = 17) -> DataFrame:
    """Repeat or thin out each source's documents so that the sources' token shares follow the chosen weights.

    Returns the input's columns with ``epoch`` (from 0) and ``block`` (the
    place of the document's block in that epoch), one row for each time that a
    document is read. Reading by epoch and block gives the training order.
    Each source reads whole epochs in which its 1024 blocks are permuted anew,
    and then the leading blocks of one more until its quota is spent. The last
    block is cut at a 1024th, so a source misses its quota by less than a
    millionth of its tokens or one document, and documents that agree in id and
    size stay together.

    ``size`` is a document's tokens (default: words). NULL sources form one
    source. Sources without tokens are read once. With the default budget every
    document is read at least once. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    doc_key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), size if size is not None else F.coalesce(F.length("text"), F.lit(0)))
    keyed = {"source_key": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
             "home_block": F.pmod(doc_key, F.lit(BLOCKS)), "part": F.pmod(F.shiftright(doc_key, 10), F.lit(BLOCKS))}
    leaves_path = scratch_path(spark, "mix-leaves")
    (docs.select(*(c.alias(n) for n, c in keyed.items()), (size if size is not None else words_in()).alias("tokens"))
     .groupBy(*keyed).agg(F.sum("tokens").alias("tokens")).write.parquet(leaves_path))
    leaves = spark.read.parquet(leaves_path)
    sources_path = scratch_path(spark, "mix-sources")
    leaves.groupBy("source_key").agg(F.sum("tokens").alias("tokens")).write.parquet(sources_path)
    sources = spark.read.parquet(sources_path)

    chosen = choose_exponent(sources, target_entropy, max_repeats, budget)
    powered = F.pow(F.col("tokens").cast("double"), F.lit(chosen.exponent))
    norm = sources.where("tokens > 0").agg(F.sum(powered)).first()[0] or 1.0
    reads = F.when(F.col("tokens") > 0, F.lit(chosen.budget) * powered / norm / F.col("tokens")).otherwise(1.0)
    quotas = (sources.withColumn("reads", F.round(reads, 9)).withColumn("epochs", F.floor("reads"))
              .select("source_key", "epochs", ((F.col("reads") - F.col("epochs")) * F.col("tokens")).alias("left")))

    ranked = (leaves.join(quotas, "source_key")
              .withColumn("last_rank", _rank(F.col("home_block"), F.col("source_key"), F.col("epochs"), seed)))
    blocks = ranked.groupBy("source_key", "last_rank", "left").agg(F.sum("tokens").alias("tokens"))
    cut_block = _cut(blocks, "last_rank", "left")
    cut_parts = (ranked.join(cut_block, ["source_key", "last_rank"]).groupBy("source_key", "part", "rest").agg(F.sum("tokens").alias("tokens")))
    cut_part = _cut(cut_parts, "part", "rest").select("source_key", F.col("part").alias("cut_part"))
    plan_path = scratch_path(spark, "mix-plan")
    (quotas.join(cut_block.select("source_key", F.col("last_rank").alias("cut_rank")), "source_key", "left").join(cut_part, "source_key", "left")
     .select("source_key", "epochs", F.coalesce("cut_rank", F.lit(-1)).alias("cut_rank"), F.coalesce("cut_part", F.lit(-1)).alias("cut_part"))
     .write.parquet(plan_path))
    plan = spark.read.parquet(plan_path)

    own = [c for c in docs.columns if c not in ("epoch", "block")]
    last_rank = _rank(F.col("home_block"), F.col("source_key"), F.col("epochs"), seed)
    once_more = (last_rank < F.col("cut_rank")) | ((last_rank == F.col("cut_rank")) & (F.col("part") < F.col("cut_part")))
    times = F.col("epochs") + once_more.cast("int")
    return (docs.select(F.struct(*own).alias("document"), *(c.alias(n) for n, c in keyed.items()))
            .join(plan, "source_key").where(times > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))))
            .select("document.*", "epoch", _rank(F.col("home_block"), F.col("source_key"), F.col("epoch"), seed).cast("int").alias("block")))
