"""What each visit channel contributes to purchases.

Members' visits and purchases form paths through channels. How often each step
follows another gives a Markov chain from the start of a path to a conversion or
to failure. A channel is worth the share of conversions that would be lost if
every step into it failed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_CHANNELS = 1000


def steps(visits: DataFrame, fact: DataFrame) -> DataFrame:
    """How often each step follows another: ``de``, ``a`` and ``veces``.

    The start of a path has no ``de``; ``a`` is a channel, or null with ``compra``
    true for a conversion and false for the end of a path that fails.
    """
    dated = visits.where("id_miembro is not null and fec_visita is not null").select(
        "id_miembro", F.col("fec_visita").alias("dia"), F.lit(False).alias("compra"), F.col("id_visita"), F.col("canal_visita").alias("canal"))
    bought = fact.where("id_miembro is not null and fec_trans is not null").select(
        "id_miembro", F.col("fec_trans").alias("dia"), F.lit(True).alias("compra")).distinct()
    ordered = Window.partitionBy("id_miembro").orderBy("dia", "compra", "id_visita")
    # A day's purchase follows its visits; the channel before it is null at the start of a path.
    path = dated.unionByName(bought, allowMissingColumns=True).select(
        "canal", "compra", F.lag("canal").over(ordered).alias("de"), F.lead("compra").over(ordered).isNull().alias("last"))
    visited = path.where("not compra")
    taken = visited.select("de", F.col("canal").alias("a"), F.lit(None).cast("boolean").alias("compra"))
    failed = visited.where("last").select(F.col("canal").alias("de"), F.lit(None).cast("string").alias("a"), F.lit(False).alias("compra"))
    converted = path.where("compra and de is not null").select("de", F.lit(None).cast("string").alias("a"), "compra")
    return taken.union(failed).union(converted).groupBy("de", "a", "compra").agg(F.count("*").alias("veces"))


def removal_effects(counts: Mapping[tuple[str | None, str | bool], int]) -> dict[str, float]:
    """The share of conversions lost without each channel.

    ``counts`` says how often a step follows another: from a channel or None, the
    start, to a channel, or to True for a conversion and False for failure.
    """
    channels = sorted({step for step in (s for pair in counts for s in pair) if isinstance(step, str)})
    place = {channel: i for i, channel in enumerate([None, *channels])}
    moves = np.zeros((len(place), len(place)))
    converts, total = np.zeros(len(place)), np.zeros(len(place))
    for (before, after), n in counts.items():
        total[place[before]] += n
        if isinstance(after, str):
            moves[place[before], place[after]] += n
        elif after:
            converts[place[before]] += n
    total = np.maximum(total, 1)
    moves, converts = moves / total[:, None], converts / total

    def reached(chain: np.ndarray) -> float:
        return float(np.linalg.solve(np.eye(len(chain)) - chain, converts)[0])

    every = reached(moves)
    effects = {}
    for channel in channels:
        without = moves.copy()
        without[:, place[channel]] = 0
        effects[channel] = max(0.0, 1 - reached(without) / every) if every else 0.0
    return effects


def atribucion_canales(visits: DataFrame, fact: DataFrame) -> DataFrame:
    """Visits, removal effect and credited conversions of every visit channel.

    Conversions are credited in proportion to the effects, so they add up to all
    paths that convert. Only the counts of steps between channels leave Spark: the
    channels are a short list, and more than ``MOST_CHANNELS`` are refused.
    """
    rows = steps(visits, fact).limit(MOST_CHANNELS**2 + 1).collect()
    counts = {(r["de"], r["a"] if r["compra"] is None else r["compra"]): r["veces"] for r in rows}
    effects = removal_effects(counts)
    if len(effects) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} visit channels")
    converted, total = sum(n for (_, after), n in counts.items() if after is True), sum(effects.values())
    visited = {channel: sum(n for (_, after), n in counts.items() if after == channel and after is not True) for channel in effects}
    return visits.sparkSession.createDataFrame(
        [(c, visited[c], e, converted * e / total if total else 0.0) for c, e in effects.items()],
        "canal_visita string, visitas bigint, efecto double, conversiones double")
