"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic.  Raking scales
the cells again and again until the tokens of every source, every language and
every topic match their targets.  A cell's scale is then the probability with
which each of its documents enters the mix, so the expected mix has the wanted
weights on all three sides at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefield.session import broadcast_if_small, stable
from rarefield.sources.tables import table

#: Sides of the mix; a missing value is a value of its own.
SIDES = ("source", "lang", "topic")
#: Tokens that a document's value should get on each side, and those it can expect.
OUTCOME = tuple(f"{side}_{what}" for side in SIDES for what in ("target", "reached"))
# UTF-8 bytes that stand for one token.
TOKEN_BYTES = 4
_DIGITS = "0123456789"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def token_weight(text: Column) -> Column:
    """Estimated tokens of a text, at least 1."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) / TOKEN_BYTES + 1).cast("long")


def surface_topic(text: Column) -> Column:
    """Coarse topic from what a text is made of.

    ``empty``, ``figures`` (a digit in 30 characters), ``headlines`` (a third
    capitals), ``notes`` (under 500 characters), ``long_form`` (from 10,000)
    and ``articles``.
    """
    size = F.length(text)

    def share(characters: str) -> Column:
        return (size - F.length(F.translate(text, characters, ""))) / size

    return (
        F.when(F.coalesce(size, F.lit(0)) == 0, F.lit("empty"))
        .when(share(_DIGITS) >= 1 / 30, F.lit("figures"))
        .when(share(_CAPITALS) >= 1 / 3, F.lit("headlines"))
        .when(size < 500, F.lit("notes"))
        .when(size >= 10_000, F.lit("long_form"))
        .otherwise(F.lit("articles"))
    )


def _targets(cells: DataFrame, side: str, wanted: Mapping[str, float] | None, flatten: float) -> Column:
    """Target share of a cell's value on one side, before scaling to a sum of one."""
    if wanted is not None:
        value = F.lit(0.0)
        for name, share in wanted.items():
            value = F.when(F.col(side) == name, F.lit(float(share))).otherwise(value)
        return value
    return F.pow(F.sum("tokens").over(Window.partitionBy(side)), F.lit(flatten))


def rake(
    cells: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    budget: float,
    flatten: float,
    rounds: int,
) -> DataFrame:
    """Add ``chance`` to cells (source, lang, topic, tokens), and what it achieves.

    For every side, ``<side>_target`` has the tokens that the cell's value should
    get in the mix and ``<side>_reached`` those it can expect.  A value falls
    short where its documents do not hold enough tokens.

    Each round scales the cells to the targets of one side after the other and
    then lowers cells that would need more tokens than they have, so that what
    they lack is made up by others in the next round.
    """
    # One row per combination of values, never per document: small enough for one task.
    cells = cells.coalesce(1)
    everything = Window.partitionBy()
    goal = F.sum("tokens").over(everything) * budget
    cells = cells.withColumn("goal", goal).withColumn("mix", F.col("tokens") * budget)
    for side in SIDES:
        part = F.row_number().over(Window.partitionBy(side).orderBy(F.lit(0)))
        cells = cells.withColumn("raw", _targets(cells, side, targets.get(side), flatten))
        cells = cells.withColumn("raw_once", F.when(part == 1, F.col("raw")).otherwise(0.0))
        total = F.sum("raw_once").over(everything)
        cells = cells.withColumn(f"{side}_goal", F.col("raw") / total * F.col("goal"))
    for done in range(rounds):
        for side in SIDES:
            current = F.sum("mix").over(Window.partitionBy(side))
            scaled = F.col("mix") * F.col(f"{side}_goal") / F.greatest(current, F.lit(1e-9))
            cells = cells.withColumn("mix", scaled)
        cells = cells.withColumn("mix", F.least("mix", "tokens"))
        if done % 4 == 3:
            cells = stable(cells).coalesce(1)
    outcome = []
    for side in SIDES:
        reached = F.sum("mix").over(Window.partitionBy(side))
        outcome += [F.col(f"{side}_goal").alias(f"{side}_target"), reached.alias(f"{side}_reached")]
    return cells.select(*SIDES, (F.col("mix") / F.col("tokens")).alias("chance"), *outcome)


def mix_sources(
    docs: DataFrame,
    topic: Column | None = None,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    budget: float = 0.7,
    flatten: float = 0.7,
    rounds: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Every document with its chance to enter the mix and the outcome of the draw.

    ``targets`` gives shares per value for some of the sides, as in
    ``{"lang": {"en": 0.6, "de": 0.4}}``; values it leaves out get nothing.  A
    side without targets gets its own token shares, evened out by the power
    ``flatten``.  ``budget`` is the share of all tokens that the mix should
    hold.  Returns row (all columns of the document), source, lang, topic,
    tokens, chance, chosen and the columns of ``OUTCOME``.  The draw depends only
    on the seed, doc_id and text, so repeated rows share their fate.

    A large budget can ask more of a rare value than all its documents hold.
    They then all enter the mix, and the value's ``reached`` stays below its
    ``target``; a smaller budget closes the gap.
    """
    text = F.col("row.text")
    placed = docs.select(F.struct("*").alias("row")).select(
        "row",
        *[F.coalesce(f"row.{c}", F.lit("(none)")).alias(c) for c in SIDES[:2]],
        (surface_topic(text) if topic is None else topic).alias("topic"),
        token_weight(text).alias("tokens"),
    )
    cells = stable(placed.groupBy(*SIDES).agg(F.sum("tokens").alias("tokens")))
    chances = stable(rake(cells, targets or {}, budget, flatten, rounds))
    draw = F.xxhash64("row.doc_id", "row.text", F.lit(seed))
    draw = F.shiftrightunsigned(draw, 11) / F.lit(2.0**53)
    return placed.join(broadcast_if_small(chances), list(SIDES)).select(
        "row", *SIDES, "tokens", "chance", (draw < F.col("chance")).alias("chosen"), *OUTCOME
    )


def draw_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents chosen for the mix, with all their columns."""
    return mix_sources(docs, **settings).where("chosen").select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its cell, its calibrated chance and whether it was drawn.

    The columns of ``OUTCOME`` tell how far its source, language and topic meet
    their targets.
    """
    return mix_sources(table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), *SIDES, "tokens", "chance", "chosen", *OUTCOME
    )
